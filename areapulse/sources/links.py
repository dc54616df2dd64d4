"""Extract download links from HTML pages using Spark expressions."""

import html.entities
import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    conv,
    decode,
    from_json,
    get,
    inline,
    length,
    lit,
    lpad,
    ltrim,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    unhex,
    when,
)

from areapulse.functions.columns import ColumnOrName, as_column, evaluate_once
from areapulse.operators.skew import join_skew_aware
from areapulse.sources.tables import read_table

# The URL substring that identifies each kind of release.
RELEASE_LINKS = {
    "labour": "Labour-market-statistics-",
    "consents": "building-consents-issued-",
    "patronage": "daily-patronage-for-at",
}

_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_REST_OF_TAG = rf"(?:[^>=]++|=\s*+{_VALUE})*+"
_OTHER_ATTRIBUTE = rf"(?!href[\s=/>])[^\s=/>]++(?:\s*+=\s*+{_VALUE})?+"
# Comments, scripts and other tags are matched in full, so that nothing inside them is mistaken for a link.
_MARKUP = "(?is)" + "|".join(
    [
        rf"<a(?=[\s/])(?:[\s/]++|{_OTHER_ATTRIBUTE})*+href\s*+=\s*+({_VALUE}){_REST_OF_TAG}>",
        r"<!(?=--).*?(?:--!?>|\z)",
        r"<(script|style|textarea|title)(?=[\s/>]).*?(?:</\2(?=[\s/>])|\z)",
        rf"<[a-z]{_REST_OF_TAG}",
    ]
)
_CHARACTER_REFERENCE = r"\A&(#[0-9]{1,8};|#[xX][0-9A-Fa-f]{1,8};|[A-Za-z0-9]++;)"


def decode_characters(text: Column) -> Column:
    """Decode HTML entities such as ``&amp;``, ``&#38;`` and ``&#x26;``. Unknown or unterminated ones are unchanged."""
    entities = {
        name: character
        for name, character in html.entities.html5.items()
        if name.endswith(";")
    }
    entity_map = from_json(lit(json.dumps(entities)), "map<string, string>")

    def decode_segment(segment: Column) -> Column:
        entity = regexp_extract(segment, _CHARACTER_REFERENCE, 1)
        digits = btrim(entity, lit("#xX;"))
        code_point = (
            when(entity.ilike("#x%"), conv(digits, 16, 10))
            .otherwise(digits)
            .try_cast("bigint")
        )
        is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
        unicode_char = when(
            is_valid, decode(unhex(lpad(F.hex(code_point), 8, "0")), "UTF-32")
        )
        character = when(entity.startswith("#"), unicode_char).otherwise(
            try_element_at(entity_map, entity)
        )
        return coalesce(concat(character, substr(segment, length(entity) + 2)), segment)

    decoded_text = array_join(transform(split(text, "(?=&)"), decode_segment), "")
    return when(text.rlike("&(?!amp;)"), decoded_text).otherwise(
        replace(text, lit("&amp;"), lit("&"))
    )


def extract_links(page: ColumnOrName) -> Column:
    """Return the ``href`` of every ``<a>`` element in a page, in document order."""
    values = array_remove(regexp_extract_all(page, lit(_MARKUP), 1), "")
    unquoted = transform(
        values, lambda value: regexp_replace(value, r"""(?s)\A(["'])(.*)\1\z""", "$2")
    )
    return transform(unquoted, decode_characters)


def first_matching_link(links: ColumnOrName, pattern: str) -> Column:
    """Return the first link that contains a match for the regex, or null if there is none."""
    return get(F.filter(links, lambda link: link.rlike(pattern)), 0)


def absolute_url(href: ColumnOrName, page_url: ColumnOrName) -> Column:
    """Return a link's absolute URL. A link without a scheme is resolved against the root of the page's site."""
    href = as_column(href)
    origin = regexp_extract(page_url, r"\A[^:/?#]+://[^/?#]*", 0)
    return when(href.rlike(r"\Ahttps?://"), href).otherwise(
        concat(origin, lit("/"), ltrim(href, lit("/")))
    )


def find_links(
    pages: DataFrame, patterns: Mapping[str, str] = RELEASE_LINKS
) -> DataFrame:
    """Return one row per page and link kind, with the first match as ``href`` and ``link_url``, or nulls if none."""
    matches = [
        struct(
            lit(kind).alias("link_kind"),
            first_matching_link("links", pattern).alias("href"),
        )
        for kind, pattern in patterns.items()
    ]
    return (
        pages.withColumn("links", evaluate_once(extract_links("html")))
        .select("snapshot_id", "economy_id", "url", inline(array(*matches)))
        .select(
            "snapshot_id",
            "link_kind",
            "economy_id",
            "href",
            absolute_url("href", "url").alias("link_url"),
        )
    )


def get_linked_file_ids(
    files: DataFrame, pages: DataFrame, *extra_join_keys: str
) -> DataFrame:
    """Return the ids of files whose ``url`` is a release link on any page, excluding drafts and unlinked downloads.

    Filter by these ids after decoding, to avoid shuffling file contents.
    """
    release_urls = (
        find_links(pages)
        .select(col("link_url").alias("url"), *extra_join_keys)
        .distinct()
    )
    file_urls = files.select("file_id", "url", *extra_join_keys)
    return join_skew_aware(
        file_urls, release_urls, ["url", *extra_join_keys], "file_id"
    ).select("file_id")


def release_links(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the current download link for each kind of release in every landing page snapshot."""
    return find_links(read_table(spark, input_dir, "landing_pages"))
