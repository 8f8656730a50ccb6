"""Substring deduplication: remove passages that exactly or nearly duplicate an earlier document.

1. Seeds are word n-grams short enough that every passage contains one. Each occurrence of a seed is
   joined to its first occurrence in the corpus, so a passage in n documents yields n - 1 pairs.
2. Each pair's anchors are chained, and the chains are aligned with an excerpt of the earlier text.
3. This can miss a passage whose seeds all first occur in shorter fragments elsewhere. Wherever that
   is possible, every minimum-length run of words is hashed and matched in the same way.
4. Seeds still not covered by a passage are checked against all their earlier occurrences, removed
   or not. This finds the edited passages that step 3 cannot.

As a result, no minimum-length run remains in two documents.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_max,
    array_size,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    flatten,
    greatest,
    inline,
    lag,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    regexp_extract_all,
    size,
    sort_array,
    spark_partition_id,
    struct,
    substr,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelgauge.llm.batches import (
    slice_by_words,
    slice_batches,
    counts_to_offsets,
    offsets_to_row_indices,
    window_hashes,
)
from reelgauge.llm.chaining import Anchor, PassageRules, align_chain, collinear_chains
from reelgauge.llm.first_uses import (
    SLICE_BYTES,
    build_first_occurrence_anchors,
    valid_window_mask,
    word_hashes,
)
from reelgauge.llm.shared_seeds import (
    dense_seed_mask,
    find_unresolved_anchors,
    find_excerpt_passages,
)
from reelgauge.llm.tables import document_key, text_hash
from reelgauge.llm.text import WHITE_SPACE, split_on_whitespace, text_or_empty
from reelgauge.operators.joins import join_skewed, salt_hot_keys
from reelgauge.session import Batches, lent_settings, get_task_count
from reelgauge.sources.scratch import materialise, release

# During the search, `document`, `source` and `source_id` hold surrogate ids from `_numbered_texts`.
_PASSAGE = """struct<start: int, end: int, source_id: bigint, source_start: int, source_end: int,
    identity: double>"""
_CHAIN_SCHEMA = """document bigint, source bigint, span struct<start: int, end: int>,
    chains array<array<struct<ours: int, theirs: int>>>"""
_FOUND_SCHEMA = f"""document bigint, passages array<{_PASSAGE}>,
    runs array<struct<seed: bigint, ours: int>>"""
# Each row holds the anchors into one source cell where `ours` equals `theirs` plus `shift`. Its
# bitmasks have one bit per seed in the cell and mark all anchors (`used`), unresolved anchors
# (`open`, see `find_unresolved_anchors`) and anchors near those (`near`).
_CELL_SCHEMA = (
    "document bigint, source bigint, cell int, shift int, used int, open int, near int"
)
_CELL_SEEDS = 16
_EXCERPT_SCHEMA = """document bigint, source bigint, start int, excerpt string,
    ours array<int>, theirs array<int>, is_open array<boolean>"""
_LATER_SCHEMA = f"document bigint, passage {_PASSAGE}"
# Excerpt bounds are rounded to multiples of this many words so similar requests share an excerpt.
_EXCERPT_GRID = 32
_PAIRS_PER_BATCH = 1_000
_SLICES_PER_BLOCK = 4
# An exact-match run is chained using only its endpoints and every Nth anchor between them.
_ANCHOR_STEP = 8
# Most sources have few excerpts, so several sources are searched in one batch.
_EXCERPTS_PER_BATCH = 4_000
# The intermediate data is mostly prose, which the default codec compresses poorly.
_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}


class _Chain(NamedTuple):
    """Anchors into the `words` of an excerpt that starts at word offset `shift` in `source`."""

    anchors: list[Anchor]
    source: int
    shift: int
    words: np.ndarray


def _keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(document_key(text_hash()), text_or_empty().alias("text"))


def _numbered_texts(docs: DataFrame, num_blocks: int) -> DataFrame:
    """Materialise each distinct `key` and `text` with an increasing surrogate id, `document`."""
    texts = _keyed_texts(docs).toDF("key", "text").repartitionByRange(num_blocks, "key")
    texts = texts.dropDuplicates(["key"]).sortWithinPartitions("key")
    id_columns = {
        "document": monotonically_increasing_id(),
        "block": spark_partition_id(),
    }
    return materialise(texts.withColumns(id_columns), "texts")


def _anchors_by_pair(seeds: DataFrame) -> DataFrame:
    """Materialise the `anchors` from later to first occurrences, per `document` and `source`."""
    occurrence = struct("document", "ours")
    shared_seeds = seeds.groupBy("seed").agg(
        count("*").alias("count"), F.min(occurrence).alias("first")
    )
    shared_seeds = materialise(shared_seeds.where("count > 1"), "shared-seeds")
    occurrences = join_skewed(
        seeds, shared_seeds.drop("count"), "seed", sizes=shared_seeds
    )
    later_occurrences = occurrences.where(occurrence != col("first"))
    pairs = later_occurrences.groupBy("document", col("first.document").alias("source"))
    anchors = collect_set(struct("ours", col("first.ours").alias("theirs")))
    result = materialise(pairs.agg(anchors.alias("anchors")), "anchors")
    release(shared_seeds)
    return result


def _flatten_anchors(batch: pa.RecordBatch) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each anchor's row index, `source`, `ours` and `theirs`, and a cross-document mask."""
    row_idx = pc.list_parent_indices(batch["ours"]).to_numpy()
    columns = [
        batch[name].flatten().to_numpy() for name in ("source", "ours", "theirs")
    ]
    return [row_idx, *columns], columns[0] != batch["document"].to_numpy()[row_idx]


def _candidate_pairs(
    batch: pa.RecordBatch, rules: PassageRules
) -> Iterator[tuple[dict, list]]:
    """Yield the document pairs that share enough seeds for a passage, with their anchors."""
    columns, is_cross_doc = _flatten_anchors(batch)
    row_idx, source, doc_pos, source_pos = columns = [
        values[is_cross_doc] for values in columns
    ]
    order = np.lexsort([source, row_idx])
    row_idx, source, doc_pos, source_pos = (values[order] for values in columns)
    same_pair = (np.diff(row_idx) == 0) & (np.diff(source) == 0)
    is_consecutive = same_pair & (np.diff(doc_pos) == 1) & (np.diff(source_pos) == 1)
    is_chained = np.ones(len(doc_pos), bool)
    is_chained[1:-1] = ~(is_consecutive[:-1] & is_consecutive[1:]) | (
        doc_pos[1:-1] % _ANCHOR_STEP == 0
    )
    bounds = np.flatnonzero(np.concatenate([[True], ~same_pair, [True]]))
    documents = batch["document"].to_numpy()
    for pair_idx in np.flatnonzero(np.diff(bounds) >= max(rules.min_seeds, 1)):
        start, end = bounds[pair_idx : pair_idx + 2]
        if len(set(source_pos[start:end].tolist())) >= rules.min_seeds:
            anchor_idx = start + np.flatnonzero(is_chained[start:end])
            pair = {"document": documents[row_idx[start]], "source": source[start]}
            yield pair, list(
                zip(doc_pos[anchor_idx].tolist(), source_pos[anchor_idx].tolist())
            )


def _chains_by_span(
    pair: dict, anchors: list[Anchor], rules: PassageRules
) -> list[dict]:
    """Chain one pair's anchors and group the chains by the disjoint source spans they need."""
    groups = []
    for chain in sorted(
        collinear_chains(anchors, rules.gap_words), key=lambda chain: chain[0][1]
    ):
        start = max(chain[0][1] - rules.reach, 0) // _EXCERPT_GRID * _EXCERPT_GRID
        end = -(-(chain[-1][1] + rules.reach) // _EXCERPT_GRID) * _EXCERPT_GRID
        if not groups or start > groups[-1]["span"]["end"]:
            groups.append(pair | {"span": {"start": start, "end": end}, "chains": []})
        groups[-1]["span"]["end"] = max(groups[-1]["span"]["end"], end)
        groups[-1]["chains"].append(chain)
    return groups


def _chain_batches(rules: PassageRules, schema: pa.Schema, batches: Batches) -> Batches:
    for batch in batches:
        for pairs in batched(_candidate_pairs(batch, rules), _PAIRS_PER_BATCH):
            rows = [group for pair in pairs for group in _chains_by_span(*pair, rules)]
            yield pa.RecordBatch.from_pylist(rows, schema)


def _with_excerpts(chains: DataFrame, texts: DataFrame) -> DataFrame:
    """Add the source `excerpt` for each `span`. Each source is split into words only once."""
    requested_spans = (
        chains.groupBy("source").agg(collect_set("span")).toDF("document", "spans")
    )
    sources = requested_spans.join(texts, "document").withColumn(
        "words", split_on_whitespace(col("text"))
    )
    span_length = col("span.end") - col("span.start")
    excerpts = sources.withColumn("span", explode("spans")).select(
        struct(col("document").alias("source"), "span").alias("request"),
        concat_ws(" ", F.slice("words", col("span.start") + 1, span_length)).alias(
            "excerpt"
        ),
    )
    requests = chains.withColumn("request", struct("source", "span"))
    return join_skewed(requests, excerpts, "request", spread_by=["document"])


def _align_documents(
    texts: DataFrame, anchors: DataFrame, rules: PassageRules
) -> DataFrame:
    """Materialise the `passages` aligned from each document's anchors, and its undecided `runs`."""
    chains = _run_step(_chain_batches, anchors, rules, _CHAIN_SCHEMA)
    candidate_list = sort_array(
        collect_list(struct("source", "span", "chains", "excerpt"))
    )
    candidates = (
        _with_excerpts(chains, texts)
        .groupBy("document")
        .agg(candidate_list.alias("candidates"))
    )
    candidates = materialise(candidates, "candidates")
    alignment_input = (
        texts.join(
            anchors.select("document", col("ours").alias("anchored")),
            "document",
            "left",
        )
        .join(candidates, "document", "left")
        .withColumns(
            {name: coalesce(name, array()) for name in ("anchored", "candidates")}
        )
    )
    aligned = _run_step(_align_batches, alignment_input, rules, _FOUND_SCHEMA)
    release(chains, candidates)
    return aligned


def _chains_by_row(candidates: pa.Array) -> list[list[_Chain]]:
    """Return each row's chains, reading by column because nested values are slow to convert."""
    flat_candidates = candidates.flatten()
    chains = flat_candidates.field("chains").flatten()
    row_offsets, candidate_offsets, chain_offsets = (
        counts_to_offsets(lists.value_lengths().to_numpy())
        for lists in (candidates, flat_candidates.field("chains"), chains)
    )
    hashes, offsets = word_hashes(flat_candidates.field("excerpt"))
    sources = flat_candidates.field("source").to_numpy().tolist()
    shifts = flat_candidates.field("span").field("start").to_numpy()
    candidate_idx = offsets_to_row_indices(candidate_offsets)
    excerpts = list(zip(sources, shifts.tolist(), np.split(hashes, offsets[1:])))
    doc_pos, source_pos = (side.to_numpy() for side in chains.flatten().flatten())
    anchors = list(
        zip(
            doc_pos.tolist(),
            (
                source_pos
                - shifts[candidate_idx[offsets_to_row_indices(chain_offsets)]]
            ).tolist(),
        )
    )
    all_chains = [
        _Chain(anchors[start:end], *excerpts[index])
        for index, (start, end) in zip(candidate_idx, pairwise(chain_offsets))
    ]
    return [
        all_chains[start:end] for start, end in pairwise(candidate_offsets[row_offsets])
    ]


def _aligned_passages(
    doc_words: list[int], chains: list[_Chain], covered: np.ndarray, rules: PassageRules
) -> Iterator[tuple]:
    """Align a document's chains, longest first, skipping those that are already `covered`."""
    for anchors, source, shift, source_words in sorted(
        chains, key=lambda chain: -len(chain.anchors)
    ):
        if all(covered[position] for position, _ in anchors):
            continue
        for alignment in align_chain(doc_words, source_words.tolist(), anchors, rules):
            covered[alignment.start : alignment.end] = True
            source_span = alignment.source_start + shift, alignment.source_end + shift
            yield alignment.start, alignment.end, source, *source_span, alignment.identity


def _undecided_runs(
    hashes: np.ndarray,
    offsets: np.ndarray,
    anchored: np.ndarray,
    covered: np.ndarray,
    rules: PassageRules,
) -> np.ndarray:
    """Return the starts of minimum-length runs with few first occurrences and no passage overlap.

    If a run has at least `min_seeds` first occurrences, any copy is anchored to it and so has
    already been aligned.
    """
    first_occurrence_cumsum = counts_to_offsets(~anchored)
    covered_cumsum = counts_to_offsets(covered)
    is_run = valid_window_mask(offsets, rules.min_words)
    seeds_in_run = rules.min_words - rules.seed_words + 1
    runs = slice(len(is_run))
    is_new = (
        first_occurrence_cumsum[seeds_in_run:][runs] - first_occurrence_cumsum[runs]
        >= rules.min_seeds
    )
    return np.flatnonzero(
        is_run & ~is_new & (covered_cumsum[rules.min_words :] == covered_cumsum[runs])
    )


def _align_batches(rules: PassageRules, schema: pa.Schema, batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        hashes, offsets = word_hashes(batch["text"])
        anchored, covered = np.zeros((2, len(hashes)), bool)
        anchor_rows = pc.list_parent_indices(batch["anchored"]).to_numpy()
        anchored[offsets[anchor_rows] + batch["anchored"].flatten().to_numpy()] = True

        passages = []
        for (start, end), chains in zip(
            pairwise(offsets), _chains_by_row(batch["candidates"])
        ):
            doc_words = hashes[start:end].tolist() if chains else []
            passages.append(
                list(_aligned_passages(doc_words, chains, covered[start:end], rules))
            )

        starts = _undecided_runs(hashes, offsets, anchored, covered, rules)
        seeds = window_hashes(hashes, rules.min_words)[starts].view(np.int64)
        positions = (
            starts - offsets[offsets.searchsorted(starts, "right") - 1]
        ).astype(np.int32)
        runs = pa.StructArray.from_arrays([seeds, positions], ["seed", "ours"])
        runs_by_row = pa.ListArray.from_arrays(np.searchsorted(starts, offsets), runs)
        yield pa.record_batch([batch["document"], passages, runs_by_row], schema=schema)


def _merge_verbatim_runs(pairs: DataFrame, run_length: int) -> DataFrame:
    """Merge the overlapping runs that a document shares with one source."""
    runs = pairs.where("document != source").select(
        "document", "source", inline("anchors")
    )
    window_spec = Window.partitionBy("document", "source").orderBy("ours")
    doc_delta, source_delta = (
        col(side) - lag(side).over(window_spec) for side in ("ours", "theirs")
    )
    with_boundaries = runs.withColumn(
        "apart",
        (doc_delta > run_length) | ((doc_delta > 1) & (doc_delta != source_delta)),
    )
    with_group_ids = with_boundaries.withColumn(
        "number", count_if("apart").over(window_spec)
    )
    passage = struct(
        F.min("ours"),
        F.max("ours") + run_length,
        "source",
        F.min("theirs"),
        F.max("theirs") + run_length,
        lit(1.0),
    )
    grouped = with_group_ids.groupBy("document", "source", "number")
    return grouped.agg(passage.cast(_PASSAGE).alias("passage")).select(
        "document", "passage"
    )


def _run_step(
    step: Callable, df: DataFrame, rules: PassageRules, schema_ddl: str
) -> DataFrame:
    """Apply `step(rules, schema, batches)` to each partition and materialise the result."""
    schema = StructType.fromDDL(schema_ddl)
    process_partition = partial(step, rules, to_arrow_schema(schema))
    return materialise(df.mapInArrow(process_partition, schema), "passage-search")


def _cell_batches(rules: PassageRules, schema: pa.Schema, batches: Batches) -> Batches:
    """Flag unresolved anchors and pack all anchors into per-cell bitmasks.

    Packing saves space, since duplicated text has one anchor per word.
    """
    for batch in batches:
        (row_idx, source, doc_pos, source_pos), is_cross_doc = _flatten_anchors(batch)
        flags = np.zeros((2, len(row_idx)), bool)
        cross_doc_anchors = row_idx[is_cross_doc], doc_pos[is_cross_doc]
        flags[:, is_cross_doc] = find_unresolved_anchors(
            *cross_doc_anchors, batch["passages"], rules
        )
        cell, bit = np.divmod(source_pos, _CELL_SEEDS)
        keys = batch["document"].to_numpy()[row_idx], source, cell, doc_pos - source_pos
        group_starts = np.flatnonzero(
            np.any([np.diff(key, prepend=-1) != 0 for key in keys], axis=0)
        )
        masks = [np.add.reduceat(flag << bit, group_starts) for flag in (1, *flags)]
        yield pa.record_batch(
            [key[group_starts] for key in keys] + masks, schema=schema
        )


def _unresolved_seed_occurrences(cells: DataFrame) -> DataFrame:
    """Materialise the seeds `used` by each document that are unresolved in it or in a later one.

    The `tried` bitmask marks the seeds that are `open` in any document.
    """
    join_keys = ["source", "cell"]
    bit_by_column = {f"last_{bit}": 1 << bit for bit in range(_CELL_SEEDS)}
    last_doc_aggs = (
        F.max(when(col("near").bitwiseAND(bit) > 0, col("document"))).alias(name)
        for name, bit in bit_by_column.items()
    )
    unresolved = (
        cells.where("near > 0")
        .groupBy(join_keys)
        .agg(bit_or("open").alias("tried"), *last_doc_aggs)
    )
    unresolved = materialise(unresolved, "open-seeds")
    first_occurrence_columns = {
        "document": col("source"),
        "shift": lit(0),
        "used": lit(-1),
        "open": lit(0),
    }
    salted_cells, salted_unresolved = salt_hot_keys(
        cells.drop("near"), unresolved, join_keys
    )
    occurrences = (
        salted_cells.join(salted_unresolved, [*join_keys, "lane"])
        .drop("lane")
        .unionByName(unresolved.withColumns(first_occurrence_columns))
    )
    is_needed = {
        bit: col(name) >= col("document") for name, bit in bit_by_column.items()
    }
    needed_mask = sum(
        when(condition, bit).otherwise(0) for bit, condition in is_needed.items()
    )
    occurrences = (
        occurrences.withColumn("used", col("used").bitwiseAND(needed_mask))
        .where("used > 0")
        .drop(*bit_by_column)
    )
    occurrence_list = collect_list(struct(*occurrences.drop("document").columns)).alias(
        "uses"
    )
    result = materialise(
        occurrences.groupBy("document").agg(occurrence_list), "seed-uses"
    )
    release(unresolved)
    return result


def _flatten_occurrences(occurrences: pa.Array) -> list[np.ndarray]:
    """Return each occurrence's row index, `source`, `ours`, `theirs`, `tried` and `open`.

    The arrays are sorted by row index, then `source`, then `ours`.
    """
    flat_cells = occurrences.flatten()
    cells = {
        field.name: flat_cells.field(field.name).to_numpy() for field in flat_cells.type
    }
    cell_idx, bit = np.nonzero(
        cells["used"][:, None] >> np.arange(_CELL_SEEDS, dtype=np.int32) & 1
    )
    row_idx = pc.list_parent_indices(occurrences).to_numpy()[cell_idx]
    source = cells["source"][cell_idx]
    source_pos = cells["cell"][cell_idx] * _CELL_SEEDS + bit
    doc_pos = source_pos + cells["shift"][cell_idx]
    flags = (cells[name][cell_idx] >> bit & 1 > 0 for name in ("tried", "open"))
    order = np.lexsort([doc_pos, source, row_idx])
    return [values[order] for values in (row_idx, source, doc_pos, source_pos, *flags)]


def _excerpt_batches(
    rules: PassageRules, schema: pa.Schema, batches: Batches
) -> Batches:
    """Extract the words within `rules.reach` of the seed occurrences in `uses`.

    Nearby occurrences with the same source share one excerpt.
    """
    for batch in slice_batches(batches):
        row_idx, _, doc_pos, _, is_candidate, _ = occurrences = _flatten_occurrences(
            batch["uses"]
        )
        keep_mask = is_candidate & dense_seed_mask(
            row_idx, doc_pos, rules.min_words * rules.min_identity, rules
        )
        if not keep_mask.any():
            continue
        row_idx, sources, doc_pos, source_pos, _, is_unresolved = (
            values[keep_mask] for values in occurrences
        )
        is_boundary = (
            (np.diff(row_idx) > 0)
            | (np.diff(sources) != 0)
            | (np.diff(doc_pos) > 2 * rules.reach)
        )
        bounds = np.flatnonzero(np.concatenate([[True], is_boundary, [True]]))
        first, last = bounds[:-1], bounds[1:] - 1
        starts = np.maximum(doc_pos[first] - rules.reach, 0)
        excerpts = slice_by_words(
            batch["text"], row_idx[first], starts, doc_pos[last] + rules.reach
        )
        anchors = (
            doc_pos - np.repeat(starts, np.diff(bounds)),
            source_pos,
            is_unresolved,
        )
        anchor_lists = (
            pa.ListArray.from_arrays(bounds, pa.array(values)) for values in anchors
        )
        keys = batch["document"].take(row_idx[first]), sources.take(first)
        yield pa.record_batch([*keys, starts, excerpts, *anchor_lists], schema=schema)


def _find_secondary_passages(
    texts: DataFrame, anchors: DataFrame, passages: DataFrame, rules: PassageRules
) -> DataFrame:
    """Materialise the matches missing from `passages` because their seeds first occur elsewhere.

    Releases `anchors`, which is not needed afterwards.
    """
    passages_by_doc = passages.groupBy("document").agg(
        collect_list("passage").alias("passages")
    )
    anchors_with_passages = anchors.join(passages_by_doc, "document", "left")
    cells = _run_step(_cell_batches, anchors_with_passages, rules, _CELL_SCHEMA)
    occurrences = _unresolved_seed_occurrences(cells)
    release(cells, anchors)
    excerpt_input = occurrences.hint("merge").join(texts, "document")
    excerpts = _run_step(_excerpt_batches, excerpt_input, rules, _EXCERPT_SCHEMA)
    release(occurrences)
    schema = to_arrow_schema(StructType.fromDDL(_LATER_SCHEMA))

    def search_bucket(group: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(list(find_excerpt_passages(group, rules)), schema)

    bucket = pmod(F.hash("source"), lit(excerpts.count() // _EXCERPTS_PER_BATCH + 1))
    bucketed = excerpts.withColumns({"lot": bucket, "salt": xxhash64("source")}).drop(
        "source"
    )
    secondary = bucketed.groupBy("lot").applyInArrow(search_bucket, _LATER_SCHEMA)
    # Deduplicate: a passage is found once per document in which any of its seeds first occur.
    window_spec = Window.partitionBy("document").orderBy(
        "passage.start", desc("passage.end"), "passage"
    )
    max_prev_end = F.max("passage.end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    secondary = secondary.withColumn("reached", zeroifnull(max_prev_end)).where(
        "passage.end > reached"
    )
    secondary = materialise(secondary.drop("reached"), "later-passages")
    release(excerpts)
    return secondary


def find_passages(docs: DataFrame, rules: PassageRules = PassageRules()) -> DataFrame:
    """Return one row per passage duplicated from an earlier document (one with a smaller `doc_id`).

    Words [`start`, `end`) of `doc_id` match words [`source_start`, `source_end`) of `source_id`
    with the given `identity`. Words are split on ASCII whitespace, indexed from 0, and compared
    after ASCII lowercasing. Exact duplicates are always found. An edited passage extends from its
    first to its last run of `end_words` unedited words, and is found regardless of which earlier
    documents contain its seeds. Duplicates within a single document are ignored.

    Null and empty texts have no passages, and texts are never truncated. A null id sorts first,
    `text_hash` breaks ties between texts with the same id, and duplicate rows count as one
    document. Empty input produces empty output, and other columns are ignored.
    """
    (total_bytes,) = docs.agg(zeroifnull(F.sum(octet_length(text_or_empty())))).first()
    spark = docs.sparkSession
    num_slices = total_bytes // SLICE_BYTES + 1
    with lent_settings(spark, _COMPRESSION_CONF):
        numbered = _numbered_texts(
            docs, max(get_task_count(spark), num_slices // _SLICES_PER_BLOCK)
        )
        texts = numbered.select("document", "text")
        anchors = build_first_occurrence_anchors(
            numbered.drop("key"), rules.seed_words, num_slices
        )
        aligned = _align_documents(texts, anchors, rules)
        run_pairs = _anchors_by_pair(aligned.select("document", inline("runs")))
        passages = aligned.select("document", explode("passages").alias("passage"))
        passages = passages.union(_merge_verbatim_runs(run_pairs, rules.min_words))
        secondary = _find_secondary_passages(texts, anchors, passages, rules)

    result = (
        passages.union(secondary).distinct().join(numbered.drop("text"), "document")
    )
    result = result.select("key", "passage", col("passage.source_id").alias("source"))
    sources = numbered.select("document", "key.doc_id").toDF("source", "source_id")
    passage_with_source_id = col("passage").withField("source_id", col("source_id"))
    result = join_skewed(result, sources, "source").withColumn(
        "passage", passage_with_source_id
    )
    result = materialise(result.select("key.*", "passage.*"), "passages")
    release(numbered, aligned, run_pairs, secondary)
    return result


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Return one row per row of `docs`, with the `passages` from `find_passages` removed.

    Each word counted in `removed_words` is removed with its trailing whitespace. `clean_text` is
    otherwise unchanged; null text becomes empty. `source_ids` lists the passages' source documents.
    """
    passage = struct(*passages.drop("doc_id", "text_hash").columns)
    grouped = passages.groupBy(struct("doc_id", "text_hash").alias("document"))
    passages_by_doc = grouped.agg(sort_array(collect_list(passage)).alias("passages"))
    # The first segment is the whitespace before the first word.
    pattern = rf"\A[{WHITE_SPACE}]+|[^{WHITE_SPACE}]+[{WHITE_SPACE}]*"
    segments = regexp_extract_all(concat(lit(" "), "text"), lit(pattern), 0)
    rows = _keyed_texts(docs).join(passages_by_doc, "document", "left")
    rows = rows.withColumn("pieces", when(col("passages").isNotNull(), segments))

    def slice_before_passage(start: Column, index: Column) -> Column:
        gap_start = coalesce(array_max(F.slice("passages.end", 1, index)) + 1, lit(0))
        return F.slice("pieces", gap_start + 1, greatest(start + 1 - gap_start, lit(0)))

    starts = array_append("passages.start", size("pieces"))
    rows = rows.withColumn("kept", flatten(transform(starts, slice_before_passage)))
    passage_list = coalesce("passages", array())
    removed_count = zeroifnull(array_size("pieces") - array_size("kept"))
    return rows.select(
        "document.doc_id",
        removed_count.cast("bigint").alias("removed_words"),
        sort_array(array_distinct(passage_list["source_id"])).alias("source_ids"),
        passage_list.alias("passages"),
        coalesce(substr(array_join("kept", ""), lit(2)), "text").alias("clean_text"),
    )
