"""Export filings as nested JSON documents, in pages of bounded size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, floor, lit, sort_array, struct

from quarterbook.operators.sizing import materialize_if_needed, union_by_name
from quarterbook.operators.skew import HotKeys, find_hot_keys, skew_join
from quarterbook.operators.windows import with_running_total
from quarterbook.schemas import FILING_KEY
from quarterbook.session import scratch_folder
from quarterbook.sources.tables import read_tables
from quarterbook.storage.exports import read_json, write_json_by_quarter

PAGE_SIZE = 200
ENTRY_FIELDS = ("tag", "ddate", "qtrs", "uom", "segments", "coreg", "value")
LINE_FIELDS = ("report", "line", "stmt", "tag", "plabel")

_PAGE_KEY = [*FILING_KEY, "page_no"]


def _paginate(
    df: DataFrame,
    fields: Sequence[str],
    struct_name: str,
    page_size: int,
    hot_keys: HotKeys,
) -> DataFrame:
    numbered = with_running_total(
        df.select(*FILING_KEY, *fields), FILING_KEY, fields, hot_keys=hot_keys
    )
    page_no = (floor(col("before") / page_size) + 1).cast("int")
    return numbered.select(
        *FILING_KEY, page_no.alias("page_no"), struct(*fields).alias(struct_name)
    )


def filing_pages(
    sub: DataFrame, num: DataFrame, pre: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Sort and paginate each filing's values (`entries`) and statement `lines`, up to `page_size` of each per page.

    Every filing has at least one page, and a page with no entries or no lines gets an empty array. Rows with
    no matching filing are dropped. Rows are collected per page, never per filing, to bound memory use.
    """
    sub, num, pre = (df.filter(col("adsh").isNotNull()) for df in (sub, num, pre))
    num_hot_keys = find_hot_keys(num, FILING_KEY)
    pre_hot_keys = find_hot_keys(pre, FILING_KEY)
    names = materialize_if_needed(
        sub.groupBy(*FILING_KEY).agg(F.max("name").alias("company_name"))
    )
    parts = [
        names.select(*FILING_KEY, lit(1).alias("page_no")),
        _paginate(num, ENTRY_FIELDS, "entry", page_size, num_hot_keys),
        _paginate(pre, LINE_FIELDS, "line", page_size, pre_hot_keys),
    ]
    pages = (
        union_by_name(parts)
        .groupBy(*_PAGE_KEY)
        .agg(
            sort_array(collect_list("entry")).alias("entries"),
            sort_array(collect_list("line")).alias("lines"),
        )
    )
    joined = skew_join(
        pages,
        names,
        FILING_KEY,
        hot_left=HotKeys(FILING_KEY, [*num_hot_keys.found, *pre_hot_keys.found]),
    )
    return joined.select(*_PAGE_KEY, "company_name", "entries", "lines")


def export_filing_pages(
    sub: DataFrame, num: DataFrame, pre: DataFrame, path: str, compressed: bool = False
) -> DataFrame:
    """Write the pages as JSON partitioned by quarter, gzipped if `compressed`, and read them back."""
    pages = filing_pages(sub, num, pre)
    write_json_by_quarter(pages, path, compressed)
    return read_json(sub.sparkSession, path, pages.schema)


def nested_filing_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every filing as nested JSON, in gzip files."""
    tables = read_tables(spark, data_dir, "raw_sub", "raw_num", "raw_pre")
    return export_filing_pages(
        *tables, scratch_folder(spark, "filing_pages"), compressed=True
    )
