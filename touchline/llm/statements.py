"""Reference DuckDB SQL for some of the ``jobs``. Tests compare each job's output with its query."""

BENCHMARK_LEAKS_SQL = r"""
WITH doc_words AS (
    SELECT doc_id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words FROM documents
), item_words AS (
    SELECT item_id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words,
           least(len(words), 5) AS width
    FROM benchmark
), item_shingles AS (
    SELECT DISTINCT item_id, unnest(list_transform(
        range(len(words) - width + 1), lambda i: array_to_string(words[i + 1 : i + width], ' ')
    )) AS shingle
    FROM item_words WHERE len(words) > 0
), doc_shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(len(words) - width + 1), lambda i: array_to_string(words[i + 1 : i + width], ' ')
    )) AS shingle
    FROM doc_words, (SELECT DISTINCT width FROM item_words WHERE len(words) > 0)
), sizes AS (
    SELECT item_id, count(*) AS size FROM item_shingles GROUP BY item_id
)
SELECT doc_id, item_id, count(*) / size AS containment
FROM doc_shingles JOIN item_shingles USING (shingle) JOIN sizes USING (item_id)
GROUP BY doc_id, item_id, size
HAVING 5 * count(*) >= 4 * size
"""

WARC_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(coalesce(html, '')) AS digest,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_page
    FROM pages
)
SELECT page_id,
       strlen(payload) AS payload_bytes,
       -- Five hexadecimal digits make four letters of base32.
       array_to_string(list_transform(range(32), lambda i: substr(
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
           ((('0x' || substr(digest, i // 4 * 5 + 1, 5))::BIGINT >> (15 - i % 4 * 5)) & 31) + 1,
           1
       )), '') AS payload_digest,
       CASE WHEN page_id = first_page THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(first_page, page_id) AS refers_to
FROM payloads
"""

FILL_IN_MIDDLE_EXAMPLES_SQL = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+') AS words,
           len(words) AS n,
           list_transform(range(4), lambda i:
               ('0x' || substr(sha256('42:' || doc_id), 8 * i + 1, 8))::BIGINT
           ) AS draws
    FROM documents
), cut AS (
    SELECT *, least(draws[1] % (n + 1), draws[2] % (n + 1)) AS low,
           greatest(draws[1] % (n + 1), draws[2] % (n + 1)) AS high,
           CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') OR draws[3] % 100 >= 50
                THEN 'plain' WHEN draws[4] % 100 < 80 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
), parts AS (
    SELECT *, coalesce(array_to_string(words[1 : low], ''), '') AS front,
           coalesce(array_to_string(words[low + 1 : high], ''), '') AS middle,
           coalesce(array_to_string(words[high + 1 : n], ''), '') AS back
    FROM cut
)
SELECT doc_id, n, form,
       CASE WHEN form <> 'plain' THEN length(front) END AS prefix_chars,
       CASE WHEN form <> 'plain' THEN length(middle) END AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || front || '<S>' || back || '<M>' || middle
                        WHEN 'spm' THEN '<S>' || back || '<P>' || front || '<M>' || middle
                        ELSE whole END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM parts
"""
