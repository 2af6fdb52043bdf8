import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from deskmetrics.llm import words

TEXTS = st.lists(st.none() | st.text(alphabet="ab \n\t\x0b\x1cé\xa0", max_size=30), max_size=6)


@given(TEXTS)
def test_words_are_runs_between_ascii_white_space(texts):
    found = words.words(pa.array(texts, pa.string()))
    expected = [(i, w) for i, text in enumerate(texts) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    assert list(zip(found.row.tolist(), found.values.take(pa.array(found.codes)).to_pylist())) == expected


@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 14))
def test_equal_windows_get_equal_numbers(codes, n):
    ids = words.window_ids(np.array(codes, dtype=np.int64), n)
    windows = [tuple(codes[i : i + n]) for i in range(len(codes) - n + 1)]
    assert len(ids) == len(windows)
    assert len(set(zip(ids.tolist(), windows))) == len(set(windows)) == len(set(ids.tolist()))


def test_slices_keep_every_row():
    batch = pa.RecordBatch.from_arrays([pa.array(["x" * 10, None, "", "y" * 100, "z"])], names=["text"])
    cut = list(words.slices([batch], size=20))
    assert [x for part in cut for x in part.column(0).to_pylist()] == batch.column(0).to_pylist()
    assert len(cut) > 1
