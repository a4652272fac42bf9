"""Message templates learned from the messages themselves.

Masking tokens with digits leaves names, paths and other changing words apart. Here templates that are
equal but for the token at one place form a family, families that share a template join into a group, and
every place that differs inside a group becomes a wildcard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.operators.logs import VARIABLE_TOKEN, parsed_lines
from loglens.session import staged

WILDCARD = "<*>"
_TOKEN = r"[^ \t\n\x0B\f\r]+"


def _tokens(template: str) -> Column:
    return F.regexp_extract_all(F.col(template), F.lit(_TOKEN), F.lit(0))


def _token_hash(seed: int, place: str | Column, token: str | Column) -> Column:
    return F.xxhash64(F.lit(seed), place, token)


def _hash_of_all(tokens: str, seed: int) -> Column:
    """Hash of all tokens and their places, from which one token's own hash can be taken out again."""
    hashes = F.transform(tokens, lambda token, place: _token_hash(seed, place, token))
    return F.aggregate(hashes, F.lit(0).cast("long"), lambda a, b: a.bitwiseXOR(b))


def template_families(templates: DataFrame, least: int = 5) -> DataFrame:
    """Members of every family, as columns family and template_id.

    templates: distinct ``template_id, template``. A family has a place at which at least ``least``
    different tokens occur while all else is equal, blanks included.
    """
    blanks = F.md5(F.regexp_replace("template", _TOKEN, "x"))
    hashed = templates.select("template_id", blanks.alias("blanks"), _tokens("template").alias("tokens"))
    hashed = hashed.select("template_id", "blanks", *[_hash_of_all("tokens", seed).alias(f"all_{seed}") for seed in (1, 2)], F.posexplode("tokens").alias("place", "token"))
    rest = [F.col(f"all_{seed}").bitwiseXOR(_token_hash(seed, "place", "token")).alias(f"rest_{seed}") for seed in (1, 2)]
    listed = hashed.select(F.struct("place", "blanks", *rest).alias("family"), "template_id")
    large = listed.groupBy("family").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    return listed.join(large.select("family"), "family")


def joined_families(members: DataFrame) -> DataFrame:
    """The group of every template in a family: ``template_id, group_id``, the smallest id it is linked with.

    Each pass hands the smallest known id through all families and then follows it one step further, so
    chains of families shorten quickly. Passes end when none changes a group.
    """
    members = staged(members, "families")
    groups, before = members.select("template_id", F.col("template_id").alias("group_id")).distinct(), None
    while True:
        least = members.join(groups, "template_id").groupBy("family").agg(F.min("group_id").alias("group_id"))
        moved = staged(members.join(least, "family").groupBy("template_id").agg(F.min("group_id").alias("group_id")), "groups")
        onward = moved.select(F.col("template_id").alias("group_id"), F.col("group_id").alias("further"))
        groups = staged(moved.join(onward, "group_id").select("template_id", F.col("further").alias("group_id")), "groups")
        state = groups.agg(F.sum(F.xxhash64("template_id", "group_id").cast("decimal(38,0)"))).first()
        if state == before:
            return groups
        before = state


def _group_templates(templates: DataFrame, groups: DataFrame) -> DataFrame:
    """Per group the one template that covers it: ``group_id, learned``."""
    grouped = templates.join(groups, "template_id")
    at_place = grouped.select("group_id", F.posexplode(_tokens("template")).alias("place", "token")).groupBy("group_id", "place")
    common = at_place.agg(F.min("token").alias("low"), F.max("token").alias("high"))
    common = common.select("group_id", F.struct("place", F.when(F.col("low") == F.col("high"), F.col("low")).otherwise(WILDCARD).alias("token")).alias("at"))
    tokens = common.groupBy("group_id").agg(F.sort_array(F.collect_list("at")).alias("tokens"))
    blanks = grouped.groupBy("group_id").agg(F.min("template").alias("any")).select("group_id", F.split("any", _TOKEN, -1).alias("blanks"))
    pieces = F.zip_with("blanks", "tokens.token", lambda blank, token: F.concat(blank, F.coalesce(token, F.lit(""))))
    return tokens.join(blanks, "group_id").select("group_id", F.array_join(pieces, "").alias("learned"))


def learned_message_templates(lines: DataFrame, least: int = 5) -> DataFrame:
    """Messages counted by learned template: ``template, n_lines, n_templates, n_hosts``.

    Starts from templates with tokens that hold a digit masked. ``n_templates`` is how many of those a
    learned one covers; a template without a family stays as it is.
    """
    masked = F.regexp_replace("message", VARIABLE_TOKEN, WILDCARD).alias("template")
    seen = parsed_lines(lines, ["host", "message"]).groupBy(masked, "host").agg(F.count(F.lit(1)).alias("n"))
    seen = staged(seen.withColumn("template_id", F.md5("template")), "templates")
    templates = seen.select("template_id", "template").distinct()
    groups = joined_families(template_families(templates, least))
    learned = groups.join(_group_templates(templates, groups), "group_id").select("template_id", "learned")
    covered = seen.join(learned, "template_id", "left").groupBy(F.coalesce("learned", "template").alias("template"))
    return covered.agg(F.sum("n").alias("n_lines"), F.count_distinct("template_id").alias("n_templates"), F.count_distinct("host").alias("n_hosts"))
