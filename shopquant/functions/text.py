"""Review text helpers."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def review_text(headline: Column | str = "review_headline", body: Column | str = "review_body") -> Column:
    """The text that sentiment scoring reads: ``headline: body``, a missing part as
    empty text (so both missing gives ``": "``).  Markup and white space are kept."""
    h = F.col(headline) if isinstance(headline, str) else headline
    b = F.col(body) if isinstance(body, str) else body
    return F.concat(F.coalesce(h, F.lit("")), F.lit(": "), F.coalesce(b, F.lit("")))


def normalized_title(title: Column | str) -> Column:
    """A product title lower-cased and trimmed, inner white space runs made one space."""
    t = F.col(title) if isinstance(title, str) else title
    return F.regexp_replace(F.regexp_replace(F.lower(t), r"^\s+|\s+$", ""), r"\s+", " ")
