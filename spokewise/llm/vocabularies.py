"""Helpers to locate and broadcast tokenizer files and to cache encoded words on executors."""

import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_FILE_BYTES = 64 * 2**20

# Per-worker cache limits: about 120 MB for typical words. Slightly more entries would make Python
# double the size of the dict's hash table.
MAX_CACHED_WORDS = 690_000
MAX_CACHED_WORD_LENGTH = 32


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(
            f"name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return os.path.join(directory, name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the tokenizer file's bytes, so the file only needs to exist on the driver."""
    if Path(path).stat().st_size > MAX_FILE_BYTES:
        raise ValueError(
            f"{path} is over {MAX_FILE_BYTES} bytes, too large for a tokenizer"
        )
    return spark.sparkContext.broadcast(Path(path).read_bytes())


def cache_word(cache: dict, word: str, result: object) -> None:
    """Cache a word's result. When full, evict the newest entries: frequent words appear early."""
    if len(cache) >= MAX_CACHED_WORDS:
        for _ in range(MAX_CACHED_WORDS // 4):
            cache.popitem()
    if len(word) <= MAX_CACHED_WORD_LENGTH:
        cache[word] = result
