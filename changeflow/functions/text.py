"""Token expressions for full-text matching and highlighting.

A token is one Han character or a maximal run of other letters and digits,
taken from the lower-cased text; everything else separates tokens. Han text
has no spaces between words, so each character stands alone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One Han character, or a run of letters and digits that are not Han.
TOKEN_PATTERN = r"\p{IsHan}|[\p{L}\p{N}&&[^\p{IsHan}]]+"

# A character that would extend a non-Han token.
_WORD_CHAR = r"[\p{L}\p{N}&&[^\p{IsHan}]]"


def tokens(text: Column) -> Column:
    """Array of the tokens of ``text`` (null for null text)."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def query_tokens_pattern(query: str) -> Column:
    """A regular expression matching, as whole tokens, any token of ``query``.

    Built from literals only, so Catalyst folds it into a constant. Han tokens
    are single characters and match wherever they occur; other tokens match
    case-insensitively and only when no letter or digit extends them, so
    ``red`` does not match inside ``bored``.
    """
    q_tokens = F.array_distinct(tokens(F.lit(query)))
    alternatives = F.transform(
        q_tokens,
        lambda t: F.when(
            t.rlike(r"^\p{IsHan}$"), F.concat(F.lit(r"\Q"), t, F.lit(r"\E"))
        ).otherwise(
            F.concat(
                F.lit(f"(?<!{_WORD_CHAR})(?iu:\\Q"),
                t,
                F.lit(f"\\E)(?!{_WORD_CHAR})"),
            )
        ),
    )
    return F.concat_ws("|", alternatives)


def highlight(text: Column, query: str, open_tag: str = "<em>", close_tag: str = "</em>") -> Column:
    """``text`` with each token equal to a token of ``query`` wrapped in tags.

    Each matching token is wrapped on its own; the rest of the text, case and
    spacing included, is unchanged.
    """
    pattern = query_tokens_pattern(query)
    replacement = open_tag.replace("$", "\\$") + "$0" + close_tag.replace("$", "\\$")
    return F.when(
        pattern == F.lit(""), text
    ).otherwise(F.regexp_replace(text, pattern, F.lit(replacement)))
