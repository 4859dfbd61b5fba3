"""The trie of conversations that begin alike.

A conversation may be rebuilt from the first turns of another one and the rest
of its own.  Its text is never put together: every turn has a short hash, a
sequence of turns has the sum of its hashes times powers of a base, modulo a few
primes, and such fingerprints combine like the sequences themselves.  So the
fingerprint of each rebuilt prefix follows from those of a head and a tail by
one multiplication and one addition.

Prefixes with equal fingerprints form a node.  That is checked, not assumed: all
members of a node must refer to the same last turn, which by induction covers
the turns before it, and all turns behind one reference must have the same role
and text.  If either fails, the work is done again with other hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wareloom.llm.ordering import in_parts, running_sums
from wareloom.session import cut_lineage

#: The largest primes below 2**31: products of two residues fit a long.
PRIMES = (2147483647, 2147483629, 2147483587, 2147483579)
NODE = ["depth", "low", "high"]
#: Ids that are joined to one text at a time: those with the same quotient.
ID_RANGE = 4096
NO_ENDS = hashlib.sha256(b"").hexdigest()


def _power(base: int, exponent: Column, prime: int) -> Column:
    """``base ** exponent % prime`` by repeated squaring."""
    squares = [pow(base, 1 << k, prime) for k in range(40)]
    start = F.struct(F.lit(1).cast("long").alias("x"), exponent.cast("long").alias("n"))
    step = lambda a, s: F.struct(
        F.when(a["n"] % 2 == 1, a["x"] * s % prime).otherwise(a["x"]).alias("x"), F.shiftright(a["n"], 1).alias("n")
    )
    return F.aggregate(F.array(*[F.lit(s).cast("long") for s in squares]), start, step, lambda a: a["x"])


def _packed(lanes: list[Column]) -> list[Column]:
    """Four residues as two longs."""
    return [F.shiftleft(lanes[0], 31) + lanes[1], F.shiftleft(lanes[2], 31) + lanes[3]]


class _Hashes:
    """Bases of the fingerprints and the hash of a turn, for one attempt."""

    def __init__(self, attempt: int):
        self.attempt = attempt
        # any numbers that differ between lanes and attempts will do
        self.bases = [int.from_bytes(hashlib.sha256(f"{attempt}/{p}".encode()).digest()[:8], "big") % (p - 2) + 2 for p in PRIMES]

    def turn(self, role: Column, text: Column) -> Column:
        return F.xxhash64(F.lit(self.attempt), role, text)

    def terms(self, turn: Column, place: Column) -> list[Column]:
        """What a turn at ``place`` adds to each residue."""
        return [
            F.pmod(F.xxhash64(turn, F.lit(k)), F.lit(p)) * _power(b, place, p) % p
            for k, (b, p) in enumerate(zip(self.bases, PRIMES))
        ]

    def moved(self, by: Column) -> list[Column]:
        """Factors that move a sequence ``by`` places to the front."""
        return [_power(pow(b, -1, p), by, p) for b, p in zip(self.bases, PRIMES)]


def _own_prefixes(hashed: DataFrame, hashes: _Hashes) -> DataFrame:
    """Every prefix of every conversation: ``place`` and hash of its last turn,
    the residues (``sum0``...) and what that turn adds to them (``term0``...)."""
    order = ["turn_no", "turn"]
    parts = in_parts(hashed, "conv", order)
    placed = running_sums(parts, "conv", order, place=F.lit(1).cast("long"))
    lanes = range(len(PRIMES))
    terms = placed.withColumns({f"term{k}": t for k, t in enumerate(hashes.terms(F.col("turn"), F.col("place")))})
    sums = running_sums(terms, "conv", order, **{f"sum{k}": F.col(f"term{k}") for k in lanes})
    return sums.select("conv", "place", "turn", "size", *[f"term{k}" for k in lanes], *[(F.col(f"sum{k}") % p).alias(f"sum{k}") for k, p in enumerate(PRIMES)])


def _paths(own: DataFrame, base: Column, head: Column, hashes: _Hashes) -> DataFrame:
    """One row for each rebuilt conversation and depth, with the node there, its
    parent, the last turn and whether the conversation ends."""
    lanes = range(len(PRIMES))
    sums = lambda name: F.struct(*[F.col(f"sum{k}").alias(f"s{k}") for k in lanes]).alias(name)
    sizes = own.groupBy("conv").agg(F.max("place").alias("n"))
    plan = sizes.select("conv", "n", base.cast("long").alias("base"), head.cast("long").alias("head"))
    plan = plan.join(sizes.select(F.col("conv").alias("base"), F.col("n").alias("n_base")), "base", "left")
    plan = plan.withColumn("taken", F.least("head", F.coalesce("n_base", F.lit(0))))
    # fingerprints of the head taken and of the turns it replaces
    longest = plan.agg(F.max("head")).first()[0] or 0
    heads = own.where(F.col("place") <= longest)
    at = heads.select("conv", "place", sums("at"))
    plan = plan.join(at.select(F.col("conv").alias("base"), F.col("place").alias("taken"), F.col("at").alias("new")), ["base", "taken"], "left")
    plan = cut_lineage(plan.join(at.select("conv", F.col("place").alias("head"), F.col("at").alias("old")), ["conv", "head"], "left"))

    zero = F.lit(0).cast("long")
    value = lambda struct, k: F.coalesce(F.col(struct)[f"s{k}"], zero)
    plan = plan.withColumns({f"times{k}": m for k, m in enumerate(hashes.moved(F.col("head") - F.col("taken")))})
    plan = plan.withColumns(
        {f"plus{k}": F.pmod(value("new", k) - F.col(f"times{k}") * value("old", k) % p, F.lit(p)) for k, p in enumerate(PRIMES)}
    )
    length = F.col("taken") + F.greatest(F.col("n") - F.col("head"), zero)

    def row(depth: Column, here: list[Column], before: list[Column], turn: Column, size: Column) -> list[Column]:
        (low, high), (up_low, up_high) = _packed(here), _packed(before)
        return [
            F.col("conv"), depth.alias("depth"), low.alias("low"), high.alias("high"), up_low.alias("up_low"), up_high.alias("up_high"),
            turn.alias("turn"), size.alias("size"), (depth == length).cast("long").alias("ends"),
        ]

    without = lambda k, p: F.pmod(F.col(f"sum{k}") - F.col(f"term{k}"), F.lit(p))
    from_head = plan.where("taken > 0").join(heads.withColumnRenamed("conv", "base"), "base").where("place <= taken")
    from_head = from_head.select(
        row(F.col("place"), [F.col(f"sum{k}") for k in lanes], [without(k, p) for k, p in enumerate(PRIMES)], F.col("turn"), F.col("size"))
    )
    joined = lambda x, k, p: (F.col(f"plus{k}") + F.col(f"times{k}") * x % p) % p
    from_own = plan.join(own, "conv").where("place > head")
    from_own = from_own.select(
        row(
            F.col("taken") + F.col("place") - F.col("head"),
            [joined(F.col(f"sum{k}"), k, p) for k, p in enumerate(PRIMES)],
            [joined(without(k, p), k, p) for k, p in enumerate(PRIMES)],
            F.col("turn"),
            F.col("size"),
        )
    )
    roots = plan.select(row(zero, [zero] * 4, [zero] * 4, zero, zero))
    return from_head.unionByName(from_own).unionByName(roots)


def _join_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined texts of each node; a node's rows follow one
    another, over as many batches as they need."""
    node, digest = None, None
    done: dict[str, list] = {c: [] for c in [*NODE, "ends_sha256"]}

    def finish():
        if node is not None:
            for c, v in zip(done, [*node, digest.hexdigest()]):
                done[c].append(v)

    def rows():
        out = pa.RecordBatch.from_arrays(
            [pa.array(done[c], pa.int64()) for c in NODE] + [pa.array(done["ends_sha256"], pa.string())], names=list(done)
        )
        for values in done.values():
            values.clear()
        return out

    for batch in batches:
        for *key, ids in zip(*[batch.column(c).to_pylist() for c in [*NODE, "ids"]]):
            if key != node:
                finish()
                node, digest = key, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ids.encode())
        yield rows()
    finish()
    yield rows()


def _end_digests(paths: DataFrame) -> DataFrame:
    """SHA-256 of the ids that end at each node.

    A digest is sequential by nature; ids are joined to longer texts before they
    meet, so that one task only runs over finished text."""
    joined = (
        paths.where("ends = 1")
        .groupBy(*NODE, F.floor(F.col("conv") / ID_RANGE).alias("range"))
        .agg(F.array_join(F.array_sort(F.collect_list("conv")), ",").alias("ids"))
    )
    return (
        joined.repartition(*NODE)
        .sortWithinPartitions(*NODE, "range")
        .drop("range")
        .mapInArrow(_join_digests, "depth long, low long, high long, ends_sha256 string")
    )


def build_trie(turns: DataFrame, base: Column | None = None, head: Column | None = None, size: Column | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns.

    ``turns`` has ``conv_id`` (an integer), ``turn``, ``role`` and ``text``.  The
    conversation ``conv`` is rebuilt as the first ``head`` turns of conversation
    ``base`` (columns over ``conv``; all its turns if it has fewer, none if it
    doesn't exist) and its own turns after its first ``head``; without them it
    stays as it is.  ``size`` of a turn's ``text`` is what sharing it saves, one
    unless given.

    Turns stand by ``turn``, NULL first; turns with equal numbers in a fixed
    order of their hashes, and repeated rows are turns of their own.  A NULL role
    or text is empty; rows without ``conv_id`` are left out.  Other columns are
    ignored, texts may have any length, and an empty table has no nodes.

    Returns, per node: ``conv_id`` (its smallest member), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``, ``saved_tokens``
    and ``ends_sha256``."""
    texts = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv"),
        F.col("turn").alias("turn_no"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    size = F.lit(1) if size is None else size
    for attempt in count():
        hashes = _Hashes(attempt)
        referred = texts.withColumn("turn", hashes.turn(F.col("role"), F.col("text")))
        hashed = cut_lineage(referred.select("conv", "turn_no", "turn", size.cast("long").alias("size")))
        own = cut_lineage(_own_prefixes(hashed, hashes))
        paths = cut_lineage(_paths(own, F.col("conv") if base is None else base, F.lit(0) if head is None else head, hashes))
        nodes = cut_lineage(
            paths.groupBy(*NODE).agg(
                F.min("conv").alias("conv_id"),
                F.count("*").alias("n_convs"),
                F.sum("ends").alias("n_ends"),
                F.max("size").alias("size"),
                F.max("up_low").alias("up_low"),
                F.max("up_high").alias("up_high"),
                (F.min("turn") != F.max("turn")).alias("mixed"),
            )
        )
        if not nodes.where("mixed").limit(1).count() and not _mixed_turns(referred, hashed):
            return _measured(paths, nodes)


def _mixed_turns(referred: DataFrame, hashed: DataFrame) -> bool:
    """Whether one reference stands for different turns."""
    repeated = hashed.groupBy("turn").count().where("count > 1").select("turn")
    content = F.struct("role", "text")
    found = referred.join(repeated, "turn", "left_semi").groupBy("turn").agg((F.min(content) != F.max(content)).alias("mixed"))
    return bool(found.where("mixed").limit(1).count())


def _measured(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add the measures of each node's subtree.

    The smallest member of a node is also that of the nodes below it on its own
    path, so each conversation owns one chain of nodes, and every node is owned
    once.  A subtree is then the chains that its members own, but for what the
    owner of its top owns above it."""
    saved = (F.col("n_convs") - 1) * F.col("size")
    chains = nodes.groupBy(F.col("conv_id").alias("conv")).agg(
        F.sum(saved).alias("saved"), F.max((F.col("n_ends") == F.col("n_convs")).cast("long")).alias("leaf")
    )
    below = paths.join(chains, "conv").groupBy(*NODE).agg(F.sum("saved").alias("saved_by_members"), F.sum("leaf").alias("n_leaves"))
    parts = in_parts(nodes.select("conv_id", *NODE, saved.alias("saved")), "conv_id", ["depth"])
    above = running_sums(parts, "conv_id", ["depth"], so_far=F.col("saved")).select(*NODE, (F.col("so_far") - F.col("saved")).alias("saved_above"))
    up = [(F.col("depth") - 1).alias("depth"), F.col("up_low").alias("low"), F.col("up_high").alias("high")]
    children = nodes.where("depth > 0").groupBy(*up).agg(F.count("*").alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("low").alias("up_low"), F.col("high").alias("up_high"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(below, NODE)
        .join(above, NODE)
        .join(children, NODE, "left")
        .join(_end_digests(paths), NODE, "left")
        .join(parents, ["depth", "up_low", "up_high"], "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"),
            "n_leaves",
            (F.col("saved_by_members") - F.col("saved_above")).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"),
        )
    )
