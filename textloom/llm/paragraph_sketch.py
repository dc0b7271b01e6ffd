"""Document fingerprints that show which paragraphs differ between versions.

A text's paragraphs are its lines, with long lines cut further at places that
the words around them set, so that an edit changes only what it touches.  They
are hashed to 64-bit digests.  Every digest is added to one cell in each third
of a small table; a cell holds a count, the XOR of its digests and the XOR of their check values.
The table of one version less that of another holds only what differs: equal
paragraphs cancel out.  Cells left with a single digest give it away, taking it
out of its other cells frees more, and so on until the table is empty.  If
that gets stuck, the tables were too small and are built again at twice the
size.

A fingerprint is a series of such tables, one for each section of the digests;
longer texts have more sections.  Two texts are compared by subtracting their
fingerprints, and only sections that get stuck are built again.  Everything is
Spark's own expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textloom.llm.common import text_or_empty
from textloom.session import checkpoint_dir

# Bits of a digest that choose the cell in each third of a table, and its section.
CELL_FIELDS, SECTION_FIELDS = (0, 12, 24), (36, 48)
# Cells per third: of a fingerprint's tables, and of those tried in turn where they get stuck.
WIDTH, LARGER_WIDTHS = 8, (16, 32, 64, 128, 256, 512, 1024, 2048, 4096)
PER_SECTION = 12
ROUNDS = 12

# A line is cut after each word whose hash is the least among REACH words on either side.
REACH = 8
# Words end after white space; from 32 characters without any, every character counts as a word.
WORD_ENDS = r"(?<=\s)|(?<=\S{32})"

CELL = "struct<n:int,digest:bigint,check:bigint>"
STATE = f"struct<cells:array<{CELL}>,left:array<bigint>,right:array<bigint>,open:boolean>"
DIFFERENCE = "struct<left:array<bigint>,right:array<bigint>>"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where lambdas refer to it again and again."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def cut_line(line: Column) -> Column:
    """``line`` with a line feed at every cut; lines of up to twice REACH words have none.

    A cut depends on the REACH words before and after it alone.  Equal words
    tie, so a line that repeats a few words is cut at every repetition.
    """
    steps = [step for n in range(1, REACH + 1) for step in (-n, n)]

    def cut(words: Column) -> Column:
        def marked(hashes: Column) -> Column:
            # The nearest words come first: most words are ruled out by one of them.
            least = lambda i: reduce(and_, [F.get(hashes, i) <= F.get(hashes, i + step) for step in steps])
            return F.array_join(F.transform(words, lambda word, i: F.when(least(i), F.concat(word, F.lit("\n"))).otherwise(word)), "")

        return F.when(F.size(words) > 2 * REACH, bind(F.transform(words, lambda word: F.xxhash64(word)), marked))

    return F.coalesce(bind(F.split(line, WORD_ENDS), cut), line)


def paragraphs(text: Column) -> Column:
    """Distinct digests of a text's paragraphs; none for an empty text."""
    cut = F.array_join(F.transform(F.split(text, "\n"), cut_line), "\n")
    parts = F.filter(F.split(cut, "\n"), lambda p: F.length(p) > 0)
    return F.array_distinct(F.transform(parts, lambda p: F.xxhash64(p)))


def _field(digest: Column, start: int, width: Column) -> Column:
    return F.shiftrightunsigned(digest, start).bitwiseAND(width - 1)


def _xor(digests: Column, start: Column, value=lambda x: x) -> Column:
    return F.aggregate(digests, start, lambda total, x: total.bitwiseXOR(value(x)))


def table(digests: Column, width: Column, negative: Column | None = None) -> Column:
    """The cells of a set of digests: three thirds of ``width`` cells, a power of two.

    Digests that are also in ``negative`` count as -1.
    """
    none = F.lit(0).cast("long")

    def third(start: int) -> Column:
        def cell(own: Column) -> Column:
            n = F.size(own)
            if negative is not None:
                n = n - 2 * F.size(F.filter(own, lambda x: F.array_contains(negative, x)))
            return F.struct(n.alias("n"), _xor(own, none).alias("digest"), _xor(own, none, F.xxhash64).alias("check"))

        members = lambda i: F.filter(digests, lambda x: _field(x, start, width) == i)
        return F.transform(F.transform(F.sequence(none, width - 1), members), cell)

    return F.concat(*map(third, CELL_FIELDS)).cast(f"array<{CELL}>")


def subtract(left: Column, right: Column) -> Column:
    """Cells of what only one of two tables of equal size holds."""
    return F.zip_with(
        left,
        right,
        lambda a, b: F.struct(
            (a["n"] - b["n"]).alias("n"),
            a["digest"].bitwiseXOR(b["digest"]).alias("digest"),
            a["check"].bitwiseXOR(b["check"]).alias("check"),
        ),
    )


def _filled(cells: Column) -> Column:
    return F.exists(cells, lambda c: (c["n"] != 0) | (c["digest"] != 0))


def peel(cells: Column, width: Column) -> Column:
    """The digests that only the left or the right table held; NULL if the table was too small."""
    nothing = F.array().cast("array<bigint>")

    def state_of(left: Column, right: Column, progress: Column) -> Callable[[Column], Column]:
        return lambda cells: F.struct(
            cells.alias("cells"), left.alias("left"), right.alias("right"), (progress & _filled(cells)).alias("open")
        ).cast(STATE)

    def step(state: Column) -> Column:
        single = F.filter(
            state["cells"], lambda c: (F.abs(c["n"]) == 1) & (F.xxhash64(c["digest"]) == c["check"])
        )
        side = lambda n: lambda found: F.array_distinct(
            F.transform(F.filter(found, lambda c: c["n"] == n), lambda c: c["digest"])
        )
        sides = bind(single, lambda found: F.struct(side(1)(found).alias("left"), side(-1)(found).alias("right")))

        def without(new: Column) -> Column:
            gone = bind(F.concat(new["left"], new["right"]), lambda digests: table(digests, width, new["right"]))
            progress = F.size(new["left"]) + F.size(new["right"]) > 0
            left, right = F.concat(state["left"], new["left"]), F.concat(state["right"], new["right"])
            return bind(subtract(state["cells"], gone), state_of(left, right, progress))

        return bind(sides, without)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)),
        bind(cells, state_of(nothing, nothing, F.lit(True))),
        lambda state, _: F.when(state["open"], step(state)).otherwise(state),
        lambda state: F.when(~_filled(state["cells"]), F.struct(state["left"], state["right"]).cast(DIFFERENCE)),
    )


def difference(left: Column, right: Column) -> Column:
    """Digests that only one of two sets holds, by tables of growing size.

    Digests that agree in all bits that choose a cell cannot be told apart by
    any table; should that happen, the sets are compared directly.
    """
    found = F.aggregate(
        F.array(*[F.lit(w).cast("long") for w in LARGER_WIDTHS]),
        F.lit(None).cast(DIFFERENCE),
        lambda done, width: F.coalesce(done, peel(subtract(table(left, width), table(right, width)), width)),
    )
    direct = F.struct(F.array_except(left, right).alias("left"), F.array_except(right, left).alias("right"))
    return F.coalesce(found, direct.cast(DIFFERENCE))


def _tables(digests: Column, groups: Column) -> Column:
    """The tables of ``groups`` squared sections, to which the digests are dealt in two steps."""
    outer, inner = SECTION_FIELDS
    all_groups = F.sequence(F.lit(0).cast("long"), groups - 1)

    def split(part: Column) -> Column:
        section = lambda i: F.filter(part, lambda x: _field(x, inner, groups) == i)
        return F.transform(F.transform(all_groups, section), lambda own: table(own, F.lit(WIDTH).cast("long")))

    coarse = F.transform(all_groups, lambda i: F.filter(digests, lambda x: _field(x, outer, groups) == i))
    return F.flatten(F.transform(coarse, split))


def sketch(digests: Column) -> Column:
    """``(groups, tables)`` of a text's digests: the tables of ``groups`` squared sections."""
    wanted = F.pow(F.lit(2), F.ceil(F.log2(F.greatest(F.size(digests), F.lit(1)) / PER_SECTION) / 2)).cast("long")
    groups = F.greatest(F.least(wanted, F.lit(4096).cast("long")), F.lit(1).cast("long"))
    return bind(groups, lambda g: F.struct(g.alias("groups"), _tables(digests, g).alias("tables")))


def likeness(left: Column, right: Column, left_sketch: Column, right_sketch: Column) -> Column:
    """Shared paragraphs of two texts as a part of all their paragraphs, 0 to 1.

    The sketches are subtracted, the smaller one built again with the sections
    of the larger.  ``left`` and ``right`` are the digests that they were made
    of, for sections that need larger tables.  Two texts without paragraphs are
    alike.
    """
    outer, inner = SECTION_FIELDS

    def differences(groups: Column) -> Column:
        tables = lambda digests, made: F.when(made["groups"] == groups, made["tables"]).otherwise(_tables(digests, groups))
        rest = F.zip_with(tables(left, left_sketch), tables(right, right_sketch), subtract)

        def peeled(cells: Column, i: Column) -> Column:
            section = lambda digests: F.filter(digests, lambda x: _field(x, outer, groups) * groups + _field(x, inner, groups) == i)
            again = bind(
                F.struct(section(left).alias("left"), section(right).alias("right")), lambda s: difference(s["left"], s["right"])
            )
            return F.coalesce(peel(cells, F.lit(WIDTH).cast("long")), again)

        return F.transform(rest, peeled)

    def share(found: Column) -> Column:
        count = lambda side: lambda n, d: n + F.size(d[side])
        union = F.size(left) + F.aggregate(found, F.lit(0), count("right"))
        shared = F.size(left) - F.aggregate(found, F.lit(0), count("left"))
        return F.when(union == 0, 1.0).otherwise(shared / union)

    return bind(bind(F.greatest(left_sketch["groups"], right_sketch["groups"]), differences), share)


def fingerprint(made: Column) -> Column:
    """A sketch as text: sections parted by ``;``, cells by spaces, each ``count:digest:check`` or ``0``."""
    cell = lambda c: F.when(c["n"] == 0, "0").otherwise(F.concat_ws(":", c["n"], c["digest"], c["check"]))
    return F.array_join(F.transform(made["tables"], lambda cells: F.array_join(F.transform(cells, cell), " ")), ";")


def _next_ids(ids: DataFrame) -> DataFrame:
    """Each ``_id`` with the next larger one; the last is followed by the first.

    Ids are range-partitioned and linked within each task; where a task ends,
    the first id of the following task comes in.
    """
    n = int(ids.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = ids.repartitionByRange(n, "_id").withColumn("task", F.spark_partition_id()).checkpoint()
    in_task = Window.partitionBy("task").orderBy("_id")
    # one row per task: few enough for one window
    firsts = placed.groupBy("task").agg(F.min("_id").alias("first"))
    tasks = Window.orderBy("task")
    whole = tasks.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    after = F.coalesce(F.lead("first").over(tasks), F.first("first").over(whole))
    after = firsts.select("task", after.alias("after"))
    linked = placed.withColumn("next", F.lead("_id").over(in_task)).join(F.broadcast(after), "task")
    return linked.withColumn("next", F.coalesce("next", "after")).drop("task", "after")


def fingerprint_versions(docs: DataFrame, text: str = "text") -> DataFrame:
    """Fingerprint every text and an edited version, and compare them.

    The edited version ends in the beginning of the next document by
    ``doc_id``: the last quarter of the text is replaced by as many characters
    of it.  Returns ``doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next``, one row per input row; the
    last two compare the text with the edited version and with the next
    document.  NULL texts count as empty; a missing id comes first; of several
    rows with the next id, the smallest text in order is taken; a single
    document is its own next.
    """
    checkpoint_dir(docs.sparkSession)
    no_id = F.lit(-(2**63))
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), no_id).alias("_id"), text_or_empty(text).alias("text"))
    texts = texts.withColumn("own", paragraphs(F.col("text")))
    quarter = F.floor(F.length("text") / 4).cast("int")
    ids = texts.groupBy("_id").agg(F.max(quarter).alias("wanted"), F.count(F.lit(1)).alias("copies"))
    links = _next_ids(ids).checkpoint()
    # Both joins part the texts by id, so they are shuffled once.
    asked = links.select("wanted", F.col("_id").alias("asker"), F.col("next").alias("_id"))
    answers = texts.join(asked, "_id").select(
        F.col("asker").alias("_id"), F.expr("substring(text, 1, wanted)").alias("beginning"), F.col("own").alias("next")
    )
    if not links.where("copies > 1").isEmpty():
        answers = answers.groupBy("_id").agg(F.min(F.struct("beginning", "next")).alias("least")).select("_id", "least.*")
    edited = F.concat(
        F.expr("substring(text, 1, length(text) - int(floor(length(text) / 4)))"),
        F.expr("substring(beginning, 1, int(floor(length(text) / 4)))"),
    )
    versions = texts.join(answers, "_id").withColumn("edited", edited)
    # Digests are kept as columns of their own, computed once for all uses below.
    versions = versions.select(
        F.nullif("_id", no_id).alias("doc_id"),
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        "own",
        paragraphs(F.col("edited")).alias("changed"),
        "next",
    )
    texts = ["own", "changed", "next"]
    versions = versions.select("*", *[sketch(F.col(t)).alias(f"{t}_sketch") for t in texts])
    own, changed, following = [(F.col(t), F.col(f"{t}_sketch")) for t in texts]
    alike = lambda a, b: likeness(a[0], b[0], a[1], b[1])
    return versions.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        fingerprint(own[1]).alias("fingerprint"),
        fingerprint(changed[1]).alias("edited_fingerprint"),
        alike(own, changed).alias("near_edited"),
        alike(own, following).alias("near_next"),
    )
