"""Header normalisation: source headers to snake-case column names.

The rewriting rules are applied in a fixed order; each rule is a small
string function.  Applied to a schema, this runs on the driver over column
names only, never over data.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame

# Camel-case word boundaries: a capital after a lower-case letter or digit,
# and the last capital of a run of capitals that is followed by a lower-case letter.
_CAMEL_BOUNDARY = re.compile(r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])")


def _question_to_is(name: str) -> str:
    if "?" not in name:
        return name
    bare = name.replace("?", "")
    return "Is" + bare[:1].upper() + bare[1:]


RULES: list[tuple[str, Callable[[str], str]]] = [
    ("fix the GrossProift misspelling", lambda n: "GrossProfit" if n == "GrossProift" else n),
    ("Rank becomes Rank_", lambda n: n.replace("Rank", "Rank_")),
    ("FTEs becomes Ftes", lambda n: n.replace("FTEs", "Ftes")),
    ("a question mark becomes an Is prefix", _question_to_is),
    ("collapse white space", lambda n: " ".join(n.split())),
    ("& becomes and", lambda n: n.replace("&", "and")),
    ("drop hyphens", lambda n: n.replace("-", "")),
    ("+ becomes plus", lambda n: n.replace("+", "plus")),
    ("/ becomes Per", lambda n: n.replace("/", "Per")),
    ("% becomes Pct", lambda n: n.replace("%", "Pct")),
    ("split camel case", lambda n: _CAMEL_BOUNDARY.sub(" ", n)),
    ("spaces become underscores", lambda n: n.replace(" ", "_")),
    ("one pass of double underscores", lambda n: n.replace("__", "_")),
    ("lower case", str.lower),
    ("is_is_ becomes is_", lambda n: n.replace("is_is_", "is_")),
    ("1st becomes first", lambda n: n.replace("1st", "first")),
]


def normalize_name(name: str) -> str:
    """Snake-case column name of a source header, e.g. 'Return?' -> 'is_return'."""
    for _, rule in RULES:
        name = rule(name)
    return name


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column of `df` by `normalize_name`."""
    return df.toDF(*[normalize_name(c) for c in df.columns])
