"""Parsing the session listing replies.

A reply body is JSON ``{"from", "total", "sessions": [...]}``. Bodies are parsed once into
Spark's VARIANT type: ``try_parse_json`` returns null exactly for text that is not JSON,
which separates malformed replies ('' , HTML error pages, cut-off JSON) from valid ones
whose value is ``null``, an empty object or an empty list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollwise.functions import first_set

_INTEGER_VARIANT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _as_integer(v: Column) -> Column:
    """A JSON integer as bigint; null for strings, fractions and out-of-range numbers."""
    return F.when(F.schema_of_variant(v).isin(*_INTEGER_VARIANT_TYPES), F.try_variant_get(v, "$", "bigint"))


def parse_listing_pages(pages: DataFrame) -> DataFrame:
    """One row per stored reply: page columns, ``valid``, ``total`` and the ``sessions`` array.

    ``sessions`` is an array of VARIANT objects, null when the body is malformed, not an
    object or has no sessions list.
    """
    # The parser ignores what follows the first value. So the body is made the first element of a
    # list whose second is its digest: that is found again only if the body is one whole value.
    digest = F.md5("body")
    listed = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit(',"'), digest, F.lit('"]')))
    doc = F.when(F.try_variant_get(listed, "$[1]", "string") == digest, F.try_variant_get(listed, "$[0]", "variant"))
    return (
        pages.select("page_id", "cluster", "fetched_at", "from_offset", "body", doc.alias("_doc"))
        .select(
            "page_id", "cluster", "fetched_at", "from_offset", "body",
            F.col("_doc").isNotNull().alias("valid"),
            _as_integer(F.try_variant_get("_doc", "$.from", "variant")).alias("reply_from"),
            _as_integer(F.try_variant_get("_doc", "$.total", "variant")).alias("total"),
            F.try_variant_get("_doc", "$.sessions", "array<variant>").alias("sessions"),
        )
    )


def listing_entries(parsed: DataFrame) -> DataFrame:
    """One row per session object of a valid reply, each stored reply counted once.

    Columns: page_id, pos, cluster, fetched_at, from_offset, reply_from (the reply's own
    ``from``), id, state, kind, app_id,
    application_id, owner, proxy_user, proxy_user_name. Strings are exactly as given;
    missing keys and JSON nulls are null; an id that is not a JSON integer is null.
    """
    objects = parsed.select(
        "page_id", "cluster", "fetched_at", "from_offset", "reply_from",
        F.posexplode("sessions").alias("pos", "obj"),
    ).where(F.schema_of_variant("obj").startswith("OBJECT"))

    def field(path: str) -> Column:
        return F.try_variant_get("obj", path, "string")

    entries = objects.select(
        "page_id", "pos", "cluster", "fetched_at", "from_offset", "reply_from",
        _as_integer(F.try_variant_get("obj", "$.id", "variant")).alias("id"),
        field("$.state").alias("state"),
        field("$.kind").alias("kind"),
        field("$.appId").alias("app_id"),
        field("$.appInfo.applicationId").alias("application_id"),
        field("$.owner").alias("owner"),
        field("$.proxyUser").alias("proxy_user"),
        field("$.proxyUserName").alias("proxy_user_name"),
    )
    return entries.dropDuplicates(["page_id", "pos"])


def effective_owner(entries: DataFrame) -> Column:
    """Owner a session is attributed to: owner, else proxyUser, else proxyUserName."""
    return first_set(entries["owner"], entries["proxy_user"], entries["proxy_user_name"])


def shown_user(entries: DataFrame) -> Column:
    """User the listing shows: owner, else proxyUser, else ''."""
    return F.coalesce(first_set(entries["owner"], entries["proxy_user"]), F.lit(""))


def shown_app_id(entries: DataFrame) -> Column:
    """Application the listing shows: appId, else appInfo.applicationId, else ''."""
    return F.coalesce(first_set(entries["app_id"], entries["application_id"]), F.lit(""))
