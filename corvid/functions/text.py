"""Column expressions for document names and tokenising.

Two tokenisers exist because the two text jobs split lines differently:

* whitespace tokens (word count, TF-IDF) split on the five characters
  space, tab, newline, carriage return and form feed, the default
  delimiters of java.util.StringTokenizer. Vertical tab and Unicode spaces
  stay inside words.
* index tokens (inverted index) split on runs of Java's ``\\s`` (space, tab,
  newline, vertical tab, form feed, carriage return) and the comma.

All patterns are Java regular expressions evaluated inside the JVM, so the
tokenisers stay in whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators of whitespace tokens: space, tab, newline, carriage return, form feed.
WS_SPLIT = "[ \\t\\n\\r\\f]+"
# Separators of index tokens: Java's \s (space, tab, newline, vertical tab,
# form feed, carriage return) plus the comma.
INDEX_SPLIT = "[ \\t\\n\\x0B\\f\\r,]+"


def base_name(path: Column | str) -> Column:
    """The text after the last '/' of a path, kept exactly as written."""
    return F.substring_index(F.col(path) if isinstance(path, str) else path, "/", -1)


def is_hidden(name: Column | str) -> Column:
    """True for names the corpus readers skip: those starting with '_' or '.'."""
    c = F.col(name) if isinstance(name, str) else name
    return c.startswith("_") | c.startswith(".")


def whitespace_split(text: Column) -> Column:
    """Split on whitespace runs; may hold empty strings at either end.

    Callers explode the array and drop the empty strings, which keeps the
    whole tokeniser inside generated code.
    """
    return F.split(text, WS_SPLIT)


def index_split(text: Column) -> Column:
    """Split on runs of whitespace and commas; may hold empty strings at the ends."""
    return F.split(text, INDEX_SPLIT)


def index_terms(text: Column) -> Column:
    """The index terms of a text in order, without empty strings; NULL for NULL."""
    return F.filter(index_split(text), lambda term: term != "")
