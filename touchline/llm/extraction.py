"""Train a ``ContentModel`` and use it to extract the main text of web pages."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.content_model import ContentModel, Forest, train
from touchline.llm.documents import sanitize_text
from touchline.llm.dom import parse
from touchline.llm.layouts import PageGenerator
from touchline.llm.steps import materialize_shared, split_batches

BLOCK_SEPARATOR = "\n\n"
TRAINING_PAGES = 256
TRAINING_PAGE_BYTES = 256 << 10


def _sample_pages(pages: DataFrame, num_pages: int) -> DataFrame:
    """Return the rows for up to ``num_pages`` ids, sampled by hash without shuffling the HTML."""
    sampled_ids = (
        pages.select("page_id").dropna().orderBy(F.xxhash64("page_id")).limit(num_pages)
    )
    return pages.join(F.broadcast(sampled_ids), "page_id", "left_semi")


def synthesize_labelled_pages(
    pages: DataFrame, num_pages: int = TRAINING_PAGES
) -> DataFrame:
    """Generate training data (``page_id``, ``html``, ``main_text``) from an unlabelled corpus.

    Samples up to ``num_pages`` pages by hash and renders their text in ``num_pages`` random
    layouts. Pages without text produce no rows.
    """
    page_id = F.col("page_id").cast("long")
    sample = materialize_shared(
        _sample_pages(pages, num_pages).select(
            page_id, sanitize_text("html").alias("html")
        )
    )
    ids = sorted(
        sampled_id for (sampled_id,) in sample.select("page_id").distinct().collect()
    )

    def generate_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for page in (page for batch in batches for page in batch.to_pylist()):
            sentences = [node.text for node in parse(page["html"]) if node.text]
            for seed in range(
                ids.index(page["page_id"]), num_pages if sentences else 0, len(ids)
            ):
                html, blocks = PageGenerator(sentences, seed).page()
                labelled = {
                    "page_id": seed,
                    "html": html,
                    "main_text": BLOCK_SEPARATOR.join(blocks),
                }
                yield pa.RecordBatch.from_pylist([labelled])

    schema = "page_id long, html string, main_text string"
    return materialize_shared(
        sample.dropDuplicates(["page_id"]).mapInArrow(generate_pages, schema)
    )


def fit_content_model(
    labelled: DataFrame,
    max_pages: int = TRAINING_PAGES,
    max_page_bytes: int = TRAINING_PAGE_BYTES,
) -> ContentModel:
    """Train a model on ``page_id``, ``html`` and ``main_text`` (the expected extraction output).

    Samples up to ``max_pages`` pages by hash, dropping rows that contain nulls or exceed
    ``max_page_bytes``. Returns the prior model if no rows remain.
    """
    rows = _sample_pages(
        labelled.select("page_id", "html", "main_text"), max_pages
    ).dropna()
    rows = rows.filter(
        F.octet_length("html") + F.octet_length("main_text") <= max_page_bytes
    )
    sample = rows.orderBy("page_id", "html").limit(max_pages).collect()
    if not sample:
        return ContentModel.prior()
    forest = Forest([parse(row.html) for row in sample])
    expected = [
        {" ".join(b.split()) for b in row.main_text.split(BLOCK_SEPARATOR)}
        for row in sample
    ]
    is_content = [
        forest.texts[leaf] in expected[forest.page[leaf]] for leaf in forest.leaves
    ]
    return train(forest, np.array(is_content, bool))


def main_texts(pages: list[str], model: ContentModel) -> list[str]:
    """Join each page's blocks with content probability above 0.5, in document order."""
    forest = Forest([*map(parse, pages)])
    blocks: list[list[str]] = [[] for _ in pages]
    content_leaves = forest.leaves[model.content(forest)[forest.leaves] > 0.5]
    for page, leaf in zip(
        forest.page[content_leaves].tolist(), content_leaves.tolist()
    ):
        blocks[page].append(forest.texts[leaf])
    return [BLOCK_SEPARATOR.join(page_blocks) for page_blocks in blocks]


def extract_main_text(pages: DataFrame, model: ContentModel) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` of each row, with boilerplate removed.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by a blank line. Blocks with a content probability of 0.5 or less are dropped. Null or empty
    HTML and pages without an article yield an empty string. There is no limit on page size or
    depth. Rows are processed independently, including duplicates and rows with a null id or URL.
    Other columns are ignored, and empty input produces empty output.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "html", 1 << 19):
            text = pa.array(main_texts(batch["html"].to_pylist(), model), pa.string())
            yield batch.drop_columns("html").append_column("text", text)

    keys = [F.col("page_id").cast("long"), F.col("url").cast("string")]
    rows = pages.select(*keys, sanitize_text("html").alias("html"))
    return rows.mapInArrow(extract_batches, "page_id long, url string, text string")
