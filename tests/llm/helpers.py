"""Synthetic text generators and shared test assertions."""

import hashlib
import random
import re
import zlib

from pyspark.sql.functions import lit

# Two synthetic strings that collide under Spark's 32-bit hash.
HASH_COLLISION_PAIR = (
    "598013f5d1f1d2fdbfb43a7251fdb3a0",
    "961b540dc1db193bdebff22aa4c15ddb",
)


def prose(seed, num_words, vocab_size=5000):
    """Generate random text that is deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(number_to_word(rng.randrange(vocab_size)) for _ in range(num_words))


def number_to_word(number):
    """Map a number to a unique synthetic word containing only letters."""
    return "w" + "".join(chr(ord("a") + int(digit)) for digit in str(number))


def with_conflicting_columns(df, *extra_columns):
    """Add ``extra_columns``, plus columns whose names collide with the operators' internal columns."""
    internal_columns = [
        "key",
        "_key",
        "_spans",
        "_hits",
        "_fields",
        "count",
        "node",
        "label",
        "row",
    ]
    return df.withColumns(
        {name: lit("mine") for name in [*internal_columns, *extra_columns]}
    )


def assign_fold(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5


def sha256(text):
    return hashlib.sha256(
        text if isinstance(text, bytes) else text.encode()
    ).hexdigest()


def normalize_rows(rows):
    return sorted(map(repr, map(tuple, rows)))


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(df):
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(df))
