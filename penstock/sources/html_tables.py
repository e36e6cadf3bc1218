"""Extract table rows from the ``html`` column of a DataFrame of pages.

Rows and cells are matched with regular expressions in the JVM and must be closed and not nested.
Other markup does not raise an error, but the extracted rows may differ from what a browser renders.
"""

from __future__ import annotations

import html
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from penstock.functions.parsing import parse_integer
from penstock.operators.layout import spread

# Pickle this module's UDF by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Matches the rest of a tag after its name. Quoted attribute values may contain ">". End of input
# also counts as a match, so truncated markup is scanned once rather than once per "<".
_TAG_TAIL_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+(?:>|\z)"""
_COMMENT_PATTERN = r"<!--.*?(?:-->|\z)"
_RAW_TEXT_PATTERN = r"<(?<raw>script|style)(?=[\s/>]).*?(?:</\k<raw>\s*>|\z)"
_TABLE_TAG_PATTERN = rf"<(?<kept>/?t[rd])(?=[\s/>]){_TAG_TAIL_PATTERN}"
_OTHER_TAG_PATTERN = rf"<(?:/?[a-z]|[!?]){_TAG_TAIL_PATTERN}"
_MARKUP_PATTERN = "(?is)" + "|".join(
    (_COMMENT_PATTERN, _RAW_TEXT_PATTERN, _TABLE_TAG_PATTERN, _OTHER_TAG_PATTERN)
)

# Placeholder for all markup other than row and cell tags.
_FRAGMENT_SEPARATOR = "<br>"
# Matches the characters that ``str.strip`` treats as whitespace.
_WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1C-\x1F]"


def _normalise_markup(page: Column) -> Column:
    """Strip attributes from row and cell tags and replace all other markup with ``<br>``."""
    stripped = F.regexp_replace(
        F.replace(page, F.lit("<>"), F.lit("&lt;>")), _MARKUP_PATTERN, "<${kept}>"
    )
    return F.replace(stripped, F.lit("<>"), F.lit(_FRAGMENT_SEPARATOR))


def _extract_tag_contents(markup: Column, tag: str) -> Column:
    return F.regexp_extract_all(markup, F.lit(rf"(?is)<{tag}>(.*?)(?=</?{tag}>|\z)"))


def _extract_plain_text(cell: Column) -> Column:
    """Trim and concatenate the text fragments of a cell that contains no HTML entities."""
    trim_pattern = rf"\A{_WHITESPACE_PATTERN}++|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++(?={_FRAGMENT_SEPARATOR}|\z)|{_FRAGMENT_SEPARATOR}{_WHITESPACE_PATTERN}*+"
    return F.regexp_replace(cell, trim_pattern, "")


def _decode_cell_texts(rows: pa.Array) -> pa.Array:
    """Unescape, trim and concatenate each cell's fragments. Spark cannot decode HTML entities."""

    def decode_cell(cell: str) -> str:
        return "".join(
            html.unescape(fragment).strip()
            for fragment in cell.split(_FRAGMENT_SEPARATOR)
        )

    decoded = pa.array(
        [list(map(decode_cell, row)) for row in rows.drop_null().to_pylist()], rows.type
    )
    is_not_null = rows.is_valid().to_numpy(zero_copy_only=False)
    return decoded.take(pa.array(is_not_null.cumsum() - 1, mask=~is_not_null))


def extract_table_rows(pages_df: DataFrame) -> DataFrame:
    """Extract the cell text of each table row, skipping the first (header) row of each page.

    Only cells from rows that contain an ampersand are sent to the Python UDF.
    """
    row_markup = _extract_tag_contents(_normalise_markup(F.col("html")), "tr")
    cells = _extract_tag_contents(F.col("markup"), "td")
    has_ampersand = F.col("markup").contains("&")
    decoded = F.arrow_udf(_decode_cell_texts, "array<string>")(
        F.when(has_ampersand, cells)
    )
    cell_texts = F.coalesce(decoded, F.transform(cells, _extract_plain_text))
    return (
        spread(pages_df, "page_id")
        .select("page_id", F.posexplode(row_markup).alias("row_no", "markup"))
        .where(F.col("row_no") > 0)
        .select("page_id", "row_no", cell_texts.alias("cells"))
    )


def parse_table_records(rows: DataFrame) -> DataFrame:
    """Parse three-cell rows as (integer x, character, integer y), dropping all other rows."""
    record = F.struct(
        parse_integer(F.get("cells", 0)).alias("x"),
        parse_integer(F.get("cells", 2)).alias("y"),
        F.get("cells", 1).alias("char"),
    )
    record_array = F.when(F.size("cells") == 3, F.array(record))
    return rows.select("page_id", "row_no", F.inline(record_array)).dropna(
        subset=["x", "y"]
    )
