"""Element extraction from generated HTML. Assumes closed tags and no same-tag nesting."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all, regexp_replace, when

_REST_OF_TAG = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+>"""


def elements(html: Column, *tags: str) -> Column:
    """Extract the inner HTML of elements matching ``tags`` (ignoring case), in document order."""
    tag_pattern = f"(?:{'|'.join(tags)})"
    end_tag = rf"/{tag_pattern}\s*+>"
    pattern = rf"(?i)<{tag_pattern}(?=[\s>]){_REST_OF_TAG}((?:[^<]++|<(?!{end_tag}))*+)<{end_tag}"
    return regexp_extract_all(html, lit(pattern), 1)


def text_of(html: Column) -> Column:
    """Strip HTML tags without trimming whitespace."""
    return regexp_replace(html, rf"<[/!]?[A-Za-z]{_REST_OF_TAG}", "")


def strip_comments(html: Column) -> Column:
    """Remove HTML comments, including any markup inside them."""
    stripped = regexp_replace(html, r"(?s)<!--.*?-->", "")
    return when(html.contains("<!--"), stripped).otherwise(html)
