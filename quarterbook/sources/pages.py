"""Extract links from fetched HTML pages."""

from collections.abc import Iterator
from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, posexplode_outer

from quarterbook.functions.text import trim_white_space
from quarterbook.operators.sizing import ensure_parallelism
from quarterbook.sources.tables import read_table

_NON_TEXT_TAGS = ("script", "style")


class _LinkCollector(HTMLParser):
    """Collect the href and text fragments of each link. As in a browser, a new <a> tag closes any open one."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.links: list[tuple[str, list[str]]] = []
        self._in_link = False
        self._in_code = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._in_code = tag in _NON_TEXT_TAGS
        if tag == "a":
            hrefs = [value or "" for name, value in attrs if name == "href"]
            self._in_link = bool(hrefs)
            if hrefs:
                self.links.append((hrefs[0], []))

    def handle_endtag(self, tag: str) -> None:
        self._in_code = False
        if tag == "a":
            self._in_link = False

    def handle_data(self, data: str) -> None:
        if self._in_link and not self._in_code:
            self.links[-1][1].append(data)


def _parse_links(html: str) -> list[dict]:
    collector = _LinkCollector()
    collector.feed(html)
    collector.close()
    return [
        {"href": href, "text": "".join(fragments)}
        for href, fragments in collector.links
    ]


def _parse_pages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    links_type = pa.list_(pa.struct({"href": pa.string(), "text": pa.string()}))
    for pages in batches:
        yield pa.array(
            [_parse_links(page or "") for page in pages.to_pylist()], links_type
        )


def _resolve_href(base: str, href: str) -> str | None:
    try:
        return urljoin(base, href)
    except ValueError:
        return None


def _resolve_hrefs(base_urls: pa.Array, hrefs: pa.Array) -> pa.Array:
    return pa.array(
        map(_resolve_href, base_urls.to_pylist(), hrefs.to_pylist()), pa.string()
    )


def resolve_url(base: Column, href: Column) -> Column:
    """Resolve `href` against `base` to an absolute URL, or null if the URL is invalid."""
    return arrow_udf(_resolve_hrefs, "string")(base, href)


def extract_page_links(pages_df: DataFrame) -> DataFrame:
    """Return one row per link that has an href, with its text, the page URL and its 1-based position in the page.

    Uses an HTML parser because regexes cannot reliably handle quoting, entities, nested markup, comments
    and scripts. Link text is trimmed; the href is left unresolved.
    """
    parse_udf = arrow_udf(_parse_pages, "array<struct<href: string, text: string>>")
    fetched_df = ensure_parallelism(
        pages_df.filter(col("html") != "").select("page_id", "url", "html"), "page_id"
    )
    links_df = fetched_df.select(
        "page_id", "url", posexplode_outer(parse_udf("html")).alias("index", "link")
    )
    return links_df.filter(col("index").isNotNull()).select(
        "page_id",
        "url",
        (col("index") + 1).alias("position"),
        "link.href",
        trim_white_space(col("link.text")).alias("link_text"),
    )


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all links from the fetched index pages."""
    return extract_page_links(read_table(spark, data_dir, "index_pages")).drop("url")
