"""Checks on SQL text received from outside, as column expressions.

The verdict of a text: remove comments outside quoted literals, trim, drop
one trailing semicolon and trim again.  Then 'empty' when nothing is left,
'multiple_statements' when a semicolon remains outside quotes, 'query' when
the first word is SELECT or WITH (any case), else 'not_a_query'.  Only
'query' texts may run.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A quoted literal ('..', "..", `..`, with doubled quotes or backslash
# escapes inside) is captured and kept; a comment is matched and dropped.
# Runs of ordinary characters are consumed possessively, so the regex engine
# recurses once per quote or escape, not once per character, and very long
# literals cannot exhaust the stack.
_LITERAL = r"""('(?:[^'\\]++|\\[\s\S]|'')*+'|"(?:[^"\\]++|\\[\s\S]|"")*+"|`(?:[^`]++|``)*+`)"""
_COMMENTS = _LITERAL + r"""|--[^\n]*|/\*[\s\S]*?(?:\*/|$)"""
_TRIM = r"^\s+|\s+$"


def _trim(c: Column) -> Column:
    return F.regexp_replace(c, _TRIM, "")


def clean_sql(text: Column) -> Column:
    """The text without comments, outer white space and one trailing semicolon."""
    stripped = _trim(F.regexp_replace(text, _COMMENTS, "$1"))
    return _trim(F.regexp_replace(stripped, r";$", ""))


def without_semicolons(sql: str) -> str:
    """The text with its comments and literals as they are, but no semicolon outside them."""
    return re.sub(_COMMENTS + "|;", lambda found: "" if found[0] == ";" else found[0], sql)


_NOT_IN = _COMMENTS + r"|(?i:(\bNOT\s+IN\s*)\((?=\s*(?:SELECT|WITH)\b))|([()])"


def not_in_distinct(sql: str) -> str:
    """The text with every ``NOT IN (SELECT ..)`` comparing to each distinct row of its subquery once.

    The answer is the same.  Spark sends the rows of such a subquery through the driver to all
    executors, so those repeated in a large table must not be among them.
    """
    wrapped: list[bool] = []  # for each open parenthesis

    def token(found: re.Match) -> str:
        if found[2]:
            wrapped.append(True)
            return f"{found[2]}(SELECT DISTINCT * FROM ("
        if found[3] == "(":
            wrapped.append(False)
        elif found[3] == ")" and wrapped and wrapped.pop():
            return "))"
        return found[0]

    return re.sub(_NOT_IN, token, sql)


def sql_verdict(text: Column) -> Column:
    cleaned = clean_sql(text)
    outside_quotes = F.regexp_replace(cleaned, _LITERAL, "")
    return (
        F.when(text.isNull() | (cleaned == ""), F.lit("empty"))
        .when(F.instr(outside_quotes, ";") > 0, F.lit("multiple_statements"))
        .when(cleaned.rlike(r"(?i)^(select|with)\b"), F.lit("query"))
        .otherwise(F.lit("not_a_query"))
    )
