"""The English stop-word list as plain text, for SQL statements of the same filters.

Spark jobs use ``StopWordsRemover.loadDefaultStopWords``; this file holds the
same words so that a SQL engine without Spark can apply the same filter.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

STOP_WORDS_FILE = Path(__file__).with_name("english_stop_words.txt")


@lru_cache(maxsize=1)
def stop_words_from_file() -> tuple[str, ...]:
    lines = STOP_WORDS_FILE.read_text(encoding="utf-8").splitlines()
    return tuple(line for line in lines if line and not line.startswith("#"))
