"""Near-duplicate documents by an inverted join over MinHash signatures.

A document is its set of two-word shingles. Documents with equal sets form a class. Classes are posted
under each coordinate of their signature together with its value; two similar classes collide in many
coordinates. With coordinates ordered from rare to frequent values, a pair with enough collisions meets
already in a short prefix of both, so only prefixes are joined, and frequent values are mostly skipped.
Candidates are confirmed on full sets. To stay linear in groups of many near copies, long posting lists
are first linked to two of their members; what this leaves apart meets under the shingles in which it
differs from the most typical member.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.components import connected_components
from loglens.llm.tables import stage
from loglens.llm.words import Run, mix, shingles, word_runs

COORDINATES = 32
#: Collisions that a pair must have; pairs at a similarity of 0.8 have fewer with a chance of 1 in 800,000.
COLLISIONS = 14
#: Members of a posting list beyond which not all of its pairs are compared.
CROWD = 64
#: Tasks over which the members of one centre are dealt.
SALTS = 16
_SEEDS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64))


def _shingle_sets(run: Run, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text in text order, and their text; a shorter text is one shingle."""
    words, bounds = run.hashes(lower=True), run.word_bounds()
    found, at = shingles(words, run.doc, width)
    doc = run.doc[at]
    for k in np.flatnonzero((np.diff(bounds) < width) & (np.diff(bounds) > 0)).tolist():
        own = np.uint64(len(words[bounds[k] : bounds[k + 1]]))
        for word in words[bounds[k] : bounds[k + 1]]:
            own = mix(np.array([own + word]))[0]
        found, doc = np.append(found, own), np.append(doc, k)
    _, first = np.unique(found ^ mix(doc + np.uint64(1)), return_index=True)
    first = first[np.argsort(doc[first], kind="stable")]
    return found[first], doc[first]


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """Per document: doc_id, n_shingles, `print` of the whole set (null if empty), signature of 32-bit values, and a byte of each."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in word_runs(batch.column(1)):
                found, doc = _shingle_sets(run, width)
                starts = np.flatnonzero(np.append(True, doc[1:] != doc[:-1])) if len(doc) else np.zeros(0, np.int64)
                owners, counts = doc[starts], np.bincount(doc, minlength=run.n_docs)
                prints: list[bytes | None] = [None] * run.n_docs
                sketches: list[bytes | None] = [None] * run.n_docs
                minima: list[np.ndarray | None] = [None] * run.n_docs
                if len(starts):
                    sums = np.stack([np.add.reduceat(mix(found + seed), starts) for seed in _SEEDS[:2]], 1)
                    least = np.stack([np.minimum.reduceat((found ^ seed) * _SEEDS[0] >> np.uint64(32), starts) for seed in _SEEDS], 1).astype(np.int64)
                    for k, owner in enumerate(owners.tolist()):
                        prints[owner], minima[owner], sketches[owner] = sums[k].tobytes(), least[k], least[k].astype(np.uint8).tobytes()
                ids = batch.column(0).slice(run.first, run.n_docs)
                yield pa.record_batch([ids, pa.array(counts, pa.int64()), pa.array(prints, pa.binary()), pa.array(minima, pa.list_(pa.int64())), pa.array(sketches, pa.binary())], ["doc_id", "n_shingles", "print", "signature", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, n_shingles long, print binary, signature array<long>, sketch binary")


def full_sets(docs: DataFrame, width: int) -> DataFrame:
    """doc_id and its sorted shingle set as 64-bit integers."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in word_runs(batch.column(1)):
                found, doc = _shingle_sets(run, width)
                parts = np.split(found, np.searchsorted(doc, np.arange(1, run.n_docs)))
                rows = pa.array([np.sort(x).view(np.int64) for x in parts], pa.list_(pa.int64()))
                yield pa.record_batch([batch.column(0).slice(run.first, run.n_docs), rows], ["doc_id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(collect, "doc_id long, shingles array<long>")


def similar(common: Column, n_a: Column, n_b: Column, percent: int) -> Column:
    """Whether so large an intersection makes two sets of these sizes similar enough."""
    return 100 * common >= percent * (n_a + n_b - common)


def _collide(left: pa.Array, right: pa.Array) -> pa.Array:
    """Whether two sketches agree in enough coordinates; different values share a byte now and then, never the reverse."""
    a, b = (np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(-1, COORDINATES) for x in (left, right))
    return pa.array((a == b).sum(1) >= COLLISIONS)


def _prefix_posts(seen: DataFrame) -> DataFrame:
    """Every class with n and sketch under the rare ones of the coordinate values that it shares with others.

    A class that shares fewer than COLLISIONS values has no partner; of m shared values, ordered by
    frequency, any partner has one of the first m - COLLISIONS + 1. All tables here grow with the corpus, so they
    meet by shuffles at every size and none is gathered on the driver.
    """
    classes = stage(
        seen.where("print is not null").groupBy("print").agg(F.min("doc_id").alias("class"), F.first("n_shingles").alias("n"), F.first("signature").alias("signature"), F.first("sketch").alias("sketch")).drop("print"),
        "classes",
    )
    posted = classes.select("class", F.posexplode("signature").alias("k", "value")).select("class", (F.shiftleft(F.col("k").cast("long"), 32) + F.col("value")).alias("element"))
    frequent = posted.groupBy("element").agg(F.count("*").alias("df")).where("df > 1")
    shared = posted.join(frequent.hint("merge"), "element").groupBy("class").agg(F.sort_array(F.collect_list(F.struct("df", "element"))).alias("shared"))
    prefix = F.slice("shared.element", F.lit(1), F.size("shared") - COLLISIONS + 1)
    posts = shared.where(F.size("shared") >= COLLISIONS).select("class", F.explode(prefix).alias("element"))
    return posts.join(classes.select("class", "n", "sketch").hint("merge"), "class")


def _meeting(x: DataFrame, y: DataFrame, condition: Column) -> DataFrame:
    """Pairs a > b of classes that meet under an element of x and y and collide often enough."""
    met = x.alias("x").join(y.alias("y"), (F.col("x.element") == F.col("y.element")) & condition)
    collide = F.arrow_udf(_collide, "boolean")
    return met.where(collide("x.sketch", "y.sketch")).select(F.greatest("x.class", "y.class").alias("a"), F.least("x.class", "y.class").alias("b")).distinct()


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose full sets are similar enough."""
    joined = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    common = F.size(F.array_intersect("set_a", "set_b"))
    counted = joined.select("a", "b", F.size("set_a").alias("n_a"), F.size("set_b").alias("n_b"), common.alias("common"))
    return counted.where(similar(F.col("common"), F.col("n_a"), F.col("n_b"), percent)).select("a", "b")


def links_between_classes(docs: DataFrame, seen: DataFrame, width: int, percent: int) -> DataFrame:
    """Confirmed links that connect all similar classes, as columns a and b."""
    posts = stage(_prefix_posts(seen), "prefixes")
    crowded = posts.groupBy("element").count().where(F.col("count") > CROWD).select("element")
    crowds = stage(posts.join(crowded, "element"), "crowds")
    few = posts.join(crowded, "element", "left_anti")
    comparable = similar(F.least("x.n", "y.n"), F.col("x.n"), F.col("y.n"), percent)
    pairs = stage(_meeting(few, few.hint("merge"), (F.col("x.class") > F.col("y.class")) & comparable), "pairs")

    involved = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).union(crowds.select("class")).distinct()
    # the ids grow with the corpus, so texts meet them by a shuffle at every size; the same one serves to drop repeated rows
    texts = docs.select("doc_id", "text").join(involved.hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    sets = stage(full_sets(texts, width), "sets")
    links = stage(_confirmed(pairs, sets, percent), "links")
    return links.union(_links_in_crowds(crowds, links, sets, percent)) if crowds.take(1) else links


def _links_in_crowds(crowds: DataFrame, links: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Further links among classes in long posting lists, without comparing all members.

    Each list is first linked to its most typical member and to one drawn by hash. Members that this leaves
    in different components are then compared by their differences from the typical one. Shingles that
    no other class in the lists has are lost for every intersection, which rules some members out.
    """
    members = crowds.select("class").distinct()
    shingled = sets.join(members, F.col("doc_id") == F.col("class"), "left_semi").select("doc_id", F.explode("shingles").alias("shingle"))
    alone = shingled.groupBy("shingle").agg(F.count("*").alias("df"), F.min("doc_id").alias("class")).where("df = 1").groupBy("class").agg(F.count("*").alias("private"))
    most = F.col("n") - F.coalesce("private", F.lit(0))
    posts = stage(crowds.join(alone, "class", "left").select("element", "class", "n", "sketch", most.alias("most")).where(similar(F.col("most"), F.col("n"), F.col("most"), percent)), "crowded")
    possible = similar(F.least("x.most", "y.most"), F.col("x.n"), F.col("y.n"), percent)

    member = F.struct("class", "n", "most", "sketch")
    typical, drawn = F.struct(F.col("most") / F.col("n"), -F.col("class")), F.struct(F.xxhash64("class", "element"), "class")
    chosen = stage(posts.groupBy("element").agg(F.max_by(member, typical).alias("typical"), F.max_by(member, drawn).alias("drawn")), "centres")
    centres = chosen.select("element", F.explode(F.array("typical", "drawn")).alias("c")).select("element", "c.*")
    first = stage(_confirmed(_meeting(posts, centres, (F.col("x.class") != F.col("y.class")) & possible), sets, percent), "crowd-links")

    components = connected_components(links.union(first)).withColumnRenamed("node", "class")
    labelled = stage(posts.select("element", "class").join(components, "class", "left").withColumn("component", F.coalesce("component", "class")), "labelled")
    split = labelled.groupBy("element").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least <> most")
    # lists whose typical members are in one component share a centre
    typicals = labelled.join(chosen.join(split, "element", "left_semi").select("element", "typical"), "element").where("class = typical.class")
    centre = typicals.groupBy("component").agg(F.max_by("class", F.struct(F.col("typical.most") / F.col("typical.n"), -F.col("class"))).alias("centre"))
    apart = labelled.join(typicals.select("element", "component").join(centre, "component").select("element", "centre"), "element")
    pairs = _pairs_by_difference(apart.select("centre", "class", "component").distinct(), sets, percent)
    return first.union(_confirmed(stage(pairs, "apart"), sets, percent))


def _pairs_by_difference(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs that connect all similar classes in different components of one centre's members, with some that are not similar.

    members: centre, class, component. Two sets that are similar differ in at most the share `slack` of their
    sizes' sum. Classes that are similar to the centre are paired with it. Another class differs from it by more, so
    that any class similar to it has part of that difference too, and at least about half of its own. Such
    pairs therefore meet under the rare ones of the shingles in which they differ from the centre, however
    alike the whole group is; where they first meet, enough of both differences must still follow.
    """
    slack = (100 - percent) / (100 + percent)
    salt = F.pmod(F.xxhash64("class"), F.lit(SALTS))
    own = members.join(sets.toDF("class", "own"), "class").withColumn("salt", salt)
    base = sets.toDF("centre", "base").join(members.select("centre").distinct(), "centre").withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    differing = F.concat(F.array_except("own", "base"), F.array_except("base", "own"))
    size = [F.size("own").alias("n"), F.size("base").alias("n_base")]
    changed = stage(own.join(base, ["centre", "salt"]).select("centre", "class", "component", *size, differing.alias("changes")), "changes")

    beyond = F.col("n_changes") - slack * (F.col("n") + F.col("n_base"))
    known = ["centre", "class", "component", "n", "n_base", "n_changes"]
    posted = changed.select(*known[:-1], F.size("changes").alias("n_changes"), F.explode("changes").alias("change"))
    # one class of each pair is beyond reach of the centre, so only changes that such a class has can be shared
    frequent = posted.groupBy("centre", "change").agg(F.count("*").alias("df"), F.max(beyond > 1e-6).alias("outside")).where("df > 1 and outside").drop("outside")
    shared = posted.join(frequent, ["centre", "change"]).groupBy(*known).agg(F.sort_array(F.collect_list(F.struct("df", "change"))).change.alias("shared"))
    shared = stage(shared, "shared-changes")


    def posts(least_common: Column) -> DataFrame:
        least = F.greatest(F.lit(1), F.ceil(least_common / 2 - 1e-6)).cast("int")
        prefix = F.posexplode(F.slice("shared", F.lit(1), F.size("shared") - least + 1)).alias("at", "change")
        return shared.where(F.size("shared") >= least).select(*known, F.size("shared").alias("n_shared"), prefix).withColumn("left", F.col("n_shared") - F.col("at"))

    x = posts(beyond).where(beyond > 1e-6).alias("x")
    y = posts(F.col("n_changes") - slack * (F.col("n") - F.col("n_base"))).alias("y")
    needed = (F.col("x.n_changes") + F.col("y.n_changes") - slack * (F.col("x.n") + F.col("y.n"))) / 2 - 1e-6
    same = (F.col("x.centre") == F.col("y.centre")) & (F.col("x.change") == F.col("y.change"))
    met = x.join(y, same & (F.col("x.component") != F.col("y.component")) & (F.least("x.left", "y.left") >= needed))
    pairs = met.select(F.greatest("x.class", "y.class").alias("a"), F.least("x.class", "y.class").alias("b"))
    central = changed.withColumn("n_changes", F.size("changes")).where((beyond <= 1e-6) & (F.col("class") != F.col("centre")))
    return pairs.union(central.select(F.greatest("class", "centre"), F.least("class", "centre"))).distinct()


def near_duplicates(docs: DataFrame, width: int = 2, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of `percent` / 100 or more.

    docs: doc_id, text. A-Z are folded; words are separated by ASCII white space; a text of fewer than
    `width` words is one shingle. Returns doc_id, n_shingles, component_id (smallest doc_id reachable over
    similar pairs) and kept (doc_id = component_id). Null and wordless texts are linked with nothing;
    repeated rows are returned each time; an empty table gives no rows; other columns are ignored.
    """
    seen = stage(signatures(docs, width), "signatures")
    joined = connected_components(links_between_classes(docs, seen, width, percent)).toDF("class", "component")
    classes = seen.where("print is not null").groupBy("print").agg(F.min("doc_id").alias("class"))
    named = classes.join(joined, "class", "left").select("print", F.coalesce("component", "class").alias("component_id"))
    found = seen.join(named, "print", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
