"""The jobs run over a folder of Parquet tables.

Every function here takes a Spark session and a folder holding one Parquet
table per name (``<folder>/doc_lines.parquet`` and so on) and returns the
job's result as a lazy DataFrame.  The tables are:

* ``doc_lines (file_name, line_no, value, ingested_at)``: lines of
  ``doc_id text`` files, the indexing corpus;
* ``text_lines`` (same columns): lines of free-text files, the
  co-occurrence corpus;
* ``edge_lines (file_name, line_no, value)``: lines of edge-list files;
* ``links (link_id, src, dst, created_at, ingested_at)``: a directed link log;
* ``tag_sets (set_id, owner_id, items, updated_at)``: set-valued records;
* ``lookups (lookup_id, query_text, issued_at)``: search requests;
* ``documents (doc_id, text, ...)``: whole documents, one record per row.

In the line tables rows that agree on ``(file_name, line_no)`` are repeated
deliveries of one line and count once; in ``links`` rows that agree on
``link_id`` are repeated deliveries of one link.

Jobs that write files put them below the session's shared checkpoint folder
(``spark.checkpoint.dir``) and return what was written, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textloom.operators import cooccurrence as co
from textloom.operators import graph
from textloom.operators import index as ix
from textloom.operators import cores, history, phrases, reachability, related, search, suggestions, tags, temporal
from textloom.operators import search_blocks as blocks
from textloom.operators import similarity as sim
from textloom.operators import sketches
from textloom.plans import jobs
from textloom.plans.incremental import IndexStore, PairCountStore
from textloom.plans.summaries import CorpusSummaryStore
from textloom.session import stored, work_path
from textloom.sources.documents import document_keys, document_quarantine, documents_from_lines, parse_document_lines
from textloom.sources.edges import edge_quarantine, edges_from_links
from textloom.sources.frequency_files import read_relative_frequency_lines, write_relative_frequency
from textloom.sources.index_files import read_index, read_index_lines, write_index
from textloom.sources.lines import distinct_lines

# Parameters of the standard reports.
WALK_LENGTH = 3
CYCLE_LENGTHS = (1, 2, 3, 4)
JOB_CYCLE_LENGTHS = (1, 2, 3, 4, 5, 6)
RELATED_FLOOR = 0.2
SIMILARITY_THRESHOLD = "0.8"
TOP_SIMILAR_FLOOR = "0.5"
UPDATE_CUTOFF = "2026-11-01T00:00:00Z"
INDEX_FILES = 8


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


# ------------------------------------------------------------ doc_lines


def _docs(spark: SparkSession, folder: str) -> DataFrame:
    return documents_from_lines(table(spark, folder, "doc_lines"))


def _docs_and_keys(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    lines = table(spark, folder, "doc_lines")
    return documents_from_lines(lines), document_keys(lines)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted ``doc_id text`` lines: ``(file_name, line_no, doc_id, text)``; the others go to a quarantine."""
    return jobs.read_documents_job(table(spark, folder, "doc_lines"), work_path(spark, "document-quarantine"))


def document_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Lines rejected for a bad id: ``(file_name, line_no, value)``."""
    return document_quarantine(table(spark, folder, "doc_lines"))


def tokenize_terms(spark: SparkSession, folder: str) -> DataFrame:
    """``(file_name, line_no, pos, doc_id, term)`` for every term occurrence."""
    return ix.tokenize_terms(_docs(spark, folder), keep=["file_name", "line_no"])


def corpus_size(spark: SparkSession, folder: str) -> DataFrame:
    """``(n_docs)``: accepted lines, term-less ones included."""
    return ix.corpus_size(document_keys(table(spark, folder, "doc_lines")))


def term_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """``(term, doc_id, tf)``."""
    return ix.term_frequency(_docs(spark, folder))


def document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """``(term, df)``."""
    return ix.document_frequency(_docs(spark, folder))


def tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """``(term, doc_id, tf, df, idf, weight)``."""
    return ix.tfidf(*_docs_and_keys(spark, folder))


def inverted_index(spark: SparkSession, folder: str) -> DataFrame:
    """``(term, doc_id, weight, rank)`` with rank by numeric id within a term."""
    return ix.inverted_index(ix.postings(*_docs_and_keys(spark, folder)))


def write_index_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the postings as posting files and return their lines.

    Returns ``(file_name, line_no, term, doc_id, weight)`` read back from
    the files.
    """
    out = work_path(spark, "index")
    write_index(ix.postings(*_docs_and_keys(spark, folder)), out, INDEX_FILES)
    return read_index_lines(spark, out)


def posting_lists(spark: SparkSession, folder: str) -> DataFrame:
    """``(term, df, postings)``, postings ascending by id."""
    return ix.posting_lists(ix.tfidf(*_docs_and_keys(spark, folder)))


def term_top_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``(term, rank, doc_id, weight)``: ten heaviest documents per term."""
    return ix.term_top_documents(ix.tfidf(*_docs_and_keys(spark, folder)), 10)


def document_top_terms(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, rank, term, weight)``: ten heaviest terms per document."""
    return ix.document_top_terms(ix.postings(*_docs_and_keys(spark, folder)), 10)


def vocabulary_stats(spark: SparkSession, folder: str) -> DataFrame:
    """``(term, df, cf, idf)``."""
    return ix.vocabulary_stats(_docs(spark, folder))


def search_top_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``(lookup_id, rank, doc_id, score)``: ten best documents per request."""
    return search.search_top_documents(
        ix.postings(*_docs_and_keys(spark, folder)), table(spark, folder, "lookups"), 10
    )


def search_by_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """``(lookup_id, rank, doc_id, score)``: ten best documents per request, from stored posting blocks."""
    path = work_path(spark, "posting-blocks")
    blocks.write_blocks(blocks.posting_blocks(ix.postings(*_docs_and_keys(spark, folder))), path)
    return blocks.search_blocks(spark.read.parquet(path), table(spark, folder, "lookups"), 10)


def _doc_term_sets(docs: DataFrame) -> DataFrame:
    # the texts of a document meet before they are split, so that its terms are not shuffled
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL").repartition("doc_id")
    terms = ix.tokenize_terms(docs).select("doc_id", "term").distinct()
    return terms.groupBy(F.col("doc_id").alias("id")).agg(
        F.array_sort(F.collect_list("term")).alias("items")
    ).withColumn("n", F.size("items"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """``(id_a, id_b, similarity)``: documents whose term sets have Jaccard >= 0.8."""
    return sim.set_similarity_join(_doc_term_sets(_docs(spark, folder)), SIMILARITY_THRESHOLD)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, representative)``: documents linked by chains of near-duplicate pairs.

    The representative is the smallest id of the group; all others can be dropped.
    """
    return sim.similar_groups(_doc_term_sets(_docs(spark, folder)), SIMILARITY_THRESHOLD).toDF("doc_id", "representative")


def related_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, rank, other_id, similarity)``: the ten documents most like each one, by cosine."""
    return related.related_documents(ix.tfidf(*_docs_and_keys(spark, folder)), RELATED_FLOOR, 10)


def phrase_search(spark: SparkSession, folder: str) -> DataFrame:
    """``(phrase, doc_id, n)``: where the phrases that were searched for stand, and how often."""
    line = ["file_name", "line_no"]
    return phrases.phrase_search(ix.tokenize_terms(_docs(spark, folder), line), table(spark, folder, "lookups"), line)


def lookup_corpus_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """``(lookup_id, term, n_docs, df, idf)`` as they stood when each request was issued."""
    lines = distinct_lines(table(spark, folder, "doc_lines"), ["file_name", "line_no", "value", "ingested_at"])
    docs = parse_document_lines(lines).where("accepted")
    return history.statistics_as_of(docs, table(spark, folder, "lookups"))


def term_counts_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """``(level, name, n_lines, n_terms, terms_est, docs_est)`` per file, per day and overall, from stored summaries."""
    store = CorpusSummaryStore(spark, work_path(spark, "corpus-summaries"))
    store.add(table(spark, folder, "doc_lines"))
    return store.report()


def incremental_index_update(spark: SparkSession, folder: str) -> DataFrame:
    """Index of the lines before the cutoff, then updated with the rest.

    Returns the stored index ``(term, doc_id, tf, df, weight)`` after the
    update; it equals a rebuild over all lines.
    """
    lines = table(spark, folder, "doc_lines")
    cutoff = F.lit(UPDATE_CUTOFF).cast("timestamp")
    store = IndexStore(spark, work_path(spark, "incremental-index"))
    store.update(documents_from_lines(lines.filter(F.col("ingested_at") < cutoff)), 0)
    store.update(documents_from_lines(lines.filter(F.col("ingested_at") >= cutoff)), 1)
    return store.index()


def approx_distinct_terms(spark: SparkSession, folder: str) -> DataFrame:
    """``(n_terms)``: estimated vocabulary size."""
    terms = ix.tokenize_terms(_docs(spark, folder))
    return sketches.approx_distinct(terms, "term").select(F.col("n_est").alias("n_terms"))


def approx_document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """``(term, df_est)``: estimated document frequency per term."""
    terms = ix.tokenize_terms(_docs(spark, folder))
    return sketches.approx_distinct_by(terms, "term", "doc_id").select(
        "term", F.col("n_est").alias("df_est")
    )


def tfidf_index_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the indexing job into fresh folders and return the postings written."""
    out = work_path(spark, "index-job")
    jobs.tfidf_index_job(
        table(spark, folder, "doc_lines"), out + "/postings", INDEX_FILES, out + "/quarantine"
    )
    return read_index(spark, out + "/postings")


def index_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """``(term, doc_id, weight)``: written postings of all terms that were searched for."""
    return search.lookup_terms(tfidf_index_job(spark, folder), table(spark, folder, "lookups"))


# ----------------------------------------------------------- text_lines


def _words(spark: SparkSession, folder: str, keep: list[str] | None = None) -> DataFrame:
    lines = distinct_lines(table(spark, folder, "text_lines"))
    return co.line_words(lines, text_col="value", keep=keep)


def tokenize_words(spark: SparkSession, folder: str) -> DataFrame:
    """``(file_name, line_no, sub_line, pos, word)``."""
    keep = ["file_name", "line_no"]
    return co.tokenize_words(_words(spark, folder, keep), keep)


def word_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """``(word, neighbor)`` for every word and later word of a line (a bag)."""
    return co.word_pairs(_words(spark, folder))


def pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``(word, neighbor, n, total)``."""
    return co.pair_counts(_words(spark, folder))


def relative_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """``(word, neighbor, freq)``."""
    return co.relative_frequency(_words(spark, folder))


def cooccurrence_stripes(spark: SparkSession, folder: str) -> DataFrame:
    """``(word, stripe)``: neighbor-to-frequency map per word."""
    return co.cooccurrence_stripes(co.relative_frequency(_words(spark, folder)))


def sort_relative_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """``(word, neighbor, freq, rank)``."""
    return co.sort_relative_frequency(co.relative_frequency(_words(spark, folder), keep=["part"]))


def write_relative_frequency_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the sorted frequencies as text and return the lines read back.

    Returns ``(file_name, line_no, word, neighbor, freq)``.
    """
    out = work_path(spark, "relative-frequency")
    write_relative_frequency(co.ordered_relative_frequency(_words(spark, folder)), out, ordered=True)
    return read_relative_frequency_lines(spark, out)


def top_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    """``(word, rank, neighbor, freq)`` for the five most frequent neighbors."""
    return co.top_neighbors(co.relative_frequency(_words(spark, folder)), 5)


def document_relative_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """``(word, neighbor, freq)`` over the texts of accepted document lines."""
    return co.relative_frequency(co.line_words(_docs(spark, folder), text_col="text"))


def relative_frequency_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the co-occurrence job into a fresh folder and return the written result.

    Returns ``(word, neighbor, freq, rank)`` where ``rank`` is the line's
    place among its word's lines in file order.
    """
    out = work_path(spark, "relative-frequency-job")
    jobs.relative_frequency_job(table(spark, folder, "text_lines"), out)
    lines = read_relative_frequency_lines(spark, out)
    # a word's lines follow each other, so their places need only its first line in each file
    runs = lines.groupBy("word", "file_name").agg(F.min("line_no").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("word").orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    runs = stored(runs.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "word-runs")
    rank = (F.col("before") + F.col("line_no") - F.col("first") + 1).cast("int").alias("rank")
    return lines.join(runs, ["word", "file_name"]).select("word", "neighbor", "freq", rank)


def incremental_relative_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Pair counts of the lines before the cutoff, then updated with the rest.

    Returns the stored ``(word, neighbor, n, total, freq)`` after the update.
    """
    lines = distinct_lines(
        table(spark, folder, "text_lines"), ["file_name", "line_no", "value", "ingested_at"]
    )
    cutoff = F.lit(UPDATE_CUTOFF).cast("timestamp")
    store = PairCountStore(spark, work_path(spark, "incremental-pairs"))
    before = lines.filter(F.col("ingested_at") < cutoff)
    after = lines.filter(F.col("ingested_at") >= cutoff)
    store.update(co.line_words(before, text_col="value"), 0)
    store.update(co.line_words(after, text_col="value"), 1)
    return store.frequencies()


def frequent_pairs_approx(spark: SparkSession, folder: str) -> DataFrame:
    """``(word, neighbor, n_est)`` for pairs making up at least 1/10000 of all pairs."""
    return sketches.frequent_pairs(_words(spark, folder, ["file_name", "line_no"]), 1e-4)


# ------------------------------------------------------------ edge_lines


def read_edges(spark: SparkSession, folder: str) -> DataFrame:
    """``(file_name, line_no, src, dst)`` for every accepted edge line; the others go to a quarantine."""
    return jobs.read_edges_job(table(spark, folder, "edge_lines"), work_path(spark, "edge-quarantine"))


def edge_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """``(file_name, line_no, value, reason)`` for every rejected edge line."""
    return edge_quarantine(table(spark, folder, "edge_lines"))


def cycle_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """``(k, n_cycles)`` for ``k = 3`` on the edge-list lines."""
    out = work_path(spark, "edge-quarantine")
    return jobs.cycle_count_job(table(spark, folder, "edge_lines"), WALK_LENGTH, out)


def cycle_count_job_params(spark: SparkSession, folder: str) -> DataFrame:
    """``(k, n_cycles)`` for ``k`` = 1 to 6 on the edge-list lines."""
    out = work_path(spark, "edge-quarantine")
    return jobs.cycle_count_job(table(spark, folder, "edge_lines"), list(JOB_CYCLE_LENGTHS), out)


# ----------------------------------------------------------------- links


def _link_edges(spark: SparkSession, folder: str) -> DataFrame:
    return edges_from_links(table(spark, folder, "links"))


def graph_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """``(id, is_source)``."""
    return graph.graph_vertices(_link_edges(spark, folder))


def page_rank(spark: SparkSession, folder: str) -> DataFrame:
    """``(id, page_rank)`` of every vertex."""
    return graph.page_rank(_link_edges(spark, folder))


def strongly_connected_components(spark: SparkSession, folder: str) -> DataFrame:
    """``(id, component)``: groups of vertices that all reach each other, named by their smallest id."""
    return reachability.strongly_connected_components(_link_edges(spark, folder))


def core_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """``(id, core_number)``: how densely knit the part of the graph around each vertex is."""
    return cores.core_numbers(_link_edges(spark, folder))


def temporal_walks(spark: SparkSession, folder: str) -> DataFrame:
    """``(link_ids, path)``: 3-walks on which each link was made within a day after the one before."""
    links = table(spark, folder, "links").where("dst IS NOT NULL").select("link_id", "src", "dst", "created_at")
    return temporal.temporal_walks(links.dropDuplicates(["link_id"]), WALK_LENGTH)


def suggested_links(spark: SparkSession, folder: str) -> DataFrame:
    """``(id, rank, suggested, n_via)``: the ten vertices that most link targets of a vertex link to."""
    return suggestions.suggested_links(_link_edges(spark, folder), 10)


def in_neighbor_sources(spark: SparkSession, folder: str) -> DataFrame:
    """``(id, n_in, sources)``."""
    return graph.in_neighbor_sources(_link_edges(spark, folder))


def k_hop_walks(spark: SparkSession, folder: str) -> DataFrame:
    """``(src, dst, path)`` for every 3-walk."""
    return graph.k_hop_walks(_link_edges(spark, folder), WALK_LENGTH)


def closed_walks(spark: SparkSession, folder: str) -> DataFrame:
    """``(src, path)`` for every closed 3-walk."""
    return graph.closed_walks(_link_edges(spark, folder), WALK_LENGTH)


def cycle_vertex_sets(spark: SparkSession, folder: str) -> DataFrame:
    """``(vertices)`` for every directed-triangle vertex set."""
    return graph.cycle_vertex_sets(_link_edges(spark, folder), WALK_LENGTH)


def count_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """``(k, n_cycles)`` for ``k`` = 1 to 4."""
    return graph.count_cycles(_link_edges(spark, folder), list(CYCLE_LENGTHS))


def vertex_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """``(id, out_degree, in_degree)``."""
    return graph.vertex_degrees(_link_edges(spark, folder))


def walk_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``(id, n_walks)`` for 3-walks."""
    return graph.walk_counts(_link_edges(spark, folder), WALK_LENGTH)


def closed_walk_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``(id, n_closed)`` for closed 3-walks."""
    return graph.closed_walk_counts(_link_edges(spark, folder), WALK_LENGTH)


def cycles_per_vertex(spark: SparkSession, folder: str) -> DataFrame:
    """``(id, n_sets)``: triangle sets per vertex."""
    return graph.cycles_per_vertex(_link_edges(spark, folder), 3)


def k_hop_reach_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``(id, n_reach)`` within 3 hops."""
    return graph.k_hop_reach_counts(_link_edges(spark, folder), WALK_LENGTH)


def approx_cycle_count(spark: SparkSession, folder: str) -> DataFrame:
    """``(n_sets_est, sampled_sets, colors)``: estimated directed-triangle sets."""
    return graph.approx_triangle_sets(_link_edges(spark, folder))


# -------------------------------------------------------------- tag_sets


def _sets(spark: SparkSession, folder: str) -> DataFrame:
    return sim.normalize_sets(table(spark, folder, "tag_sets"), "set_id", "items")


def clean_tag_sets(spark: SparkSession, folder: str) -> DataFrame:
    """``(set_id, items)`` with one common form for all spellings of a tag; the forms are kept as a table."""
    sets = table(spark, folder, "tag_sets")
    return tags.clean_sets(sets, stored(tags.common_forms(sets), "tag-forms"))


def set_similarity_join(spark: SparkSession, folder: str) -> DataFrame:
    """``(id_a, id_b, similarity)`` with Jaccard >= 0.8."""
    return sim.set_similarity_join(_sets(spark, folder), SIMILARITY_THRESHOLD)


def duplicate_sets(spark: SparkSession, folder: str) -> DataFrame:
    """``(items, set_ids, n)`` for sets shared by several records."""
    return sim.duplicate_sets(_sets(spark, folder))


def top_similar_sets(spark: SparkSession, folder: str) -> DataFrame:
    """``(set_id, rank, other_id, similarity)``: five best partners at 0.5 or more."""
    return sim.top_similar_sets(_sets(spark, folder), TOP_SIMILAR_FLOOR, 5)


def tag_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """``(item, n_sets)``."""
    return sim.item_frequency(_sets(spark, folder))


def approx_similarity_join(spark: SparkSession, folder: str) -> DataFrame:
    """``(id_a, id_b, similarity)`` found by MinHash and verified exactly."""
    return sim.minhash_similarity_join(_sets(spark, folder), SIMILARITY_THRESHOLD)


def set_similarity_join_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the similarity job into a fresh folder and return the pairs written."""
    out = work_path(spark, "similarity-job")
    jobs.set_similarity_join_job(table(spark, folder, "tag_sets"), out, SIMILARITY_THRESHOLD)
    return spark.read.parquet(out)


# ------------------------------------------------------------- documents


def _shared_docs(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "documents").select("doc_id", "text")


def shared_documents_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """``(term, doc_id, tf, df, idf, weight)`` of the documents table."""
    return ix.tfidf(_shared_docs(spark, folder))


def shared_documents_relative_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """``(word, neighbor, freq, rank)`` over the lines of the documents table."""
    words = co.line_words(_shared_docs(spark, folder), text_col="text")
    return co.sort_relative_frequency(co.relative_frequency(words, keep=["part"]))


def shared_documents_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """``(id_a, id_b, similarity)``: documents whose term sets have Jaccard >= 0.8."""
    return sim.set_similarity_join(_doc_term_sets(_shared_docs(spark, folder)), SIMILARITY_THRESHOLD)
