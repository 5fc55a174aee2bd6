import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import split_words
from tickvol.frames import create_local_df
from tickvol.llm.arrays import merge_spans, rebatch_by_key, hash_words
from tickvol.llm.components import find_component_roots
from tickvol.llm.counters import count_cells
from tickvol.llm.staging import scratch, materialize
from tickvol.session import get_shared_dir


@given(st.lists(st.text("aA\x00é \n\x1c", max_size=40), min_size=1))
def test_word_hashes_match_iff_words_match(texts):
    hashes, offsets = hash_words(pa.array(["skipped", *texts])[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert np.diff(offsets).tolist() == [len(split_words(text)) for text in texts]
    assert len(set(zip(hashes, expected))) == len(set(hashes)) == len(set(expected))


@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 6))))
def test_merge_spans_preserves_coverage_and_merges_adjacent_spans(spans):
    starts, lengths = np.array(spans, int).reshape(-1, 2).T
    starts, ends = merge_spans(starts, starts + lengths)
    covered = {
        position for start, length in spans for position in range(start, start + length)
    }
    assert [
        position for span in zip(starts, ends) for position in range(*span)
    ] == sorted(covered)
    assert (starts[1:] > ends[:-1]).all()


@given(st.lists(st.integers(0, 9)), st.integers(1, 7), st.integers(1, 7))
def test_rebatch_does_not_split_keys_across_blocks(keys, batch_rows, block_rows):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_rows
    )
    blocks = [
        block["key"].to_pylist() for block in rebatch_by_key(batches, "key", block_rows)
    ]
    assert sum(blocks, []) == sorted(keys)
    assert sum(len(set(block)) for block in blocks) == len(set(keys))


def test_counters_are_summed_over_tasks_and_slices(spark):
    size = 70_001
    cells = spark.range(3000, numPartitions=20).selectExpr(
        f"if(id % 3 = 0, 7, id * id % {size})"
    )
    counts = count_cells(cells, lambda batch: [batch[0].to_numpy()], size)
    assert {cell: counts[cell] for cell in counts.nonzero()[0]} == Counter(
        cell for (cell,) in cells.collect()
    )


def test_scratch_tables_are_deleted_on_exit_and_materialized_tables_persist(spark):
    with scratch(spark, "passing") as stage:
        materialized_df = materialize(stage(spark.range(5)), "lasting")
        assert list(Path(get_shared_dir(spark)).glob("passing-*"))
    assert not list(Path(get_shared_dir(spark)).glob("passing-*"))
    assert materialized_df.count() == 5


def test_component_root_is_smallest_node_for_paths_stars_and_self_loops(spark):
    path = random.Random(1).sample(range(20), 20)
    star = [(150, leaf) for leaf in range(100, 200)]
    edges = create_local_df(
        spark, [*zip(path, path[1:]), *star, *star, (300, 300)], "a long, b long"
    )
    with scratch(spark, "components") as stage:
        roots = sorted(find_component_roots(edges, stage).collect())
    assert roots == [
        (node, node // 100 * 100) for node in [*range(1, 20), *range(101, 200)]
    ]
