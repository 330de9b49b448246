"""What submitted source text does to warehouse tables, read from the text itself."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pollwise.operators.sequence import next_marked
from pollwise.operators.statements import KEY, statement_outcomes
from pollwise.schemas import OK

_WORD = "[A-Za-z0-9_]"
# ``database.table``: not the start of a longer dotted name, and not the module of an import.
_NAME = rf"({_WORD}+\.{_WORD}++)(?!\.)(?!\s+import(?!{_WORD}))"


def _mentions(keywords: str, functions: str) -> str:
    """Names after one of the ``keywords`` (in any case), or that open the quoted argument of one of the ``functions``."""
    return rf"(?<!{_WORD})(?:(?i:{keywords})\s+|(?:{functions})\(\s*['\"]){_NAME}"


READ = _mentions("from|join", "table")
WRITTEN = _mentions(r"into|overwrite|table(?:\s+if(?:\s+not)?\s+exists)?", "saveAsTable|insertInto")


def table_mentions(code: Column) -> Column:
    """The tables a source text mentions, as distinct structs of lower-cased ``table_name`` and
    ``access``, which is 'read' or 'write'."""
    def named(pattern: str, access: str) -> Column:
        names = F.regexp_extract_all(code, F.lit(pattern), 1)
        return F.transform(names, lambda name: F.struct(F.lower(name).alias("table_name"), F.lit(access).alias("access")))

    return F.array_distinct(F.concat(named(READ, "read"), named(WRITTEN, "write")))


def table_usage(polls: DataFrame, registry: DataFrame) -> DataFrame:
    """Per table and access: statements that mention it, distinct users of their sessions, and
    when the last of them was submitted.

    The source text is searched where it is read; only the names found are moved."""
    key = ["session_id", "statement_id", "table_name", "access"]
    found = polls.select("session_id", "statement_id", "ts", F.explode(table_mentions(F.col("code"))).alias("m")).select(
        "session_id", "statement_id", "ts", "m.*").groupBy(*key).agg(F.min("ts").alias("submitted"))
    per_session = found.groupBy("session_id", "table_name", "access").agg(
        F.count(F.lit(1)).alias("n"), F.max("submitted").alias("last"))
    users = registry.select(F.col("id").alias("session_id"), F.when(F.col("user_name") != "", F.col("user_name")).alias("user_name"))
    return per_session.join(users, "session_id", "left").groupBy("table_name", "access").agg(
        F.sum("n").alias("statements"), F.countDistinct("user_name").alias("users"), F.max("last").alias("last_used"))


def written_mentions(code: Column) -> Column:
    """The tables a source text writes, in the order of the text, as structs of lower-cased
    ``table_name`` and ``drop``, which tells whether the mention drops the table."""
    mentions = F.regexp_extract_all(code, F.lit(rf"(?:(?<!{_WORD})(?i:drop)\s+)?{WRITTEN}"), F.lit(0))
    return F.transform(mentions, lambda m: F.struct(
        F.lower(F.regexp_extract(m, rf"({_WORD}+\.{_WORD}+)$", 1)).alias("table_name"),
        m.rlike(rf"^(?i:drop\s+table(?:\s+if\s+exists)?)\s+{_WORD}+\.{_WORD}+$").alias("drop")))


def table_drop_losses(polls: DataFrame, registry: DataFrame) -> DataFrame:
    """Successful statements that dropped a table which another user had written since it was last
    dropped: who lost how many writes, and the last of them.

    Statements are ordered by submission, then session and statement id. What a statement leaves
    written is lost to the next statement that drops the table. Users that are null or '' are
    nobody's other user."""
    order = ["submitted", *KEY]
    mentions = polls.select(*KEY, "seq", written_mentions(F.col("code")).alias("m")).where(F.size("m") > 0)
    named = mentions.groupBy(*KEY).agg(F.min_by("m", "seq").alias("m")).select(*KEY, F.posexplode("m").alias("at", "m"))
    per_table = named.groupBy(*KEY, "m.table_name").agg(F.bool_or("m.drop").alias("drops"), F.max_by(~F.col("m.drop"), "at").alias("leaves"))
    ok = statement_outcomes(polls, True, ()).where(F.col("outcome") == OK).select(*order)
    # Within a statement the drop comes before what it leaves, which only a later one can lose.
    steps = F.explode(F.array_compact(F.array(F.when(F.col("drops"), F.lit(0)), F.when(F.col("leaves"), F.lit(1))))).alias("step")
    events = per_table.join(ok, KEY).select("table_name", *order, steps)
    lost = next_marked(events, "table_name", "submitted", [*KEY, "step"], F.col("step") == 0, "by").where("step = 1 and by is not null")
    users = registry.where(F.col("user_name") != "").select(F.col("id").alias("session_id"), "user_name")
    per_user = lost.join(users, "session_id").groupBy("table_name", "by", "user_name").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.struct(*order)).alias("last"))
    droppers = users.select(F.col("session_id").alias("_dropper"), F.col("user_name").alias("dropped_by"))
    others = per_user.join(droppers, F.col("by.session_id") == F.col("_dropper")).where(F.col("user_name") != F.col("dropped_by"))
    return others.groupBy("by", "table_name", "dropped_by").agg(
        F.sum("n").alias("lost_statements"), F.count(F.lit(1)).alias("lost_users"),
        F.max(F.struct("last", "user_name")).alias("_last"),
    ).select("by.session_id", "by.statement_id", "table_name", "dropped_by", F.col("by.submitted").alias("dropped_at"), "lost_statements",
             "lost_users", F.col("_last.user_name").alias("last_user"), F.col("_last.last.submitted").alias("last_written_at"))
