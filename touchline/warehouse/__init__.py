"""The warehouse and the restartable jobs that update it."""
