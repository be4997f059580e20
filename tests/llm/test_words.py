import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from affinity.llm import words


@settings(deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="aAbB éß\t\n\x0b\x1c#", max_size=30)), max_size=8))
def test_equal_words_and_only_those_have_equal_hashes(texts):
    hashes, bounds = words.hash_words(pa.array(texts, pa.string()))
    split = [(t or "").encode().lower().split() for t in texts]
    assert [b - a for a, b in zip(bounds, bounds[1:])] == [len(s) for s in split]
    flat = [w for s in split for w in s]
    assert len({*zip(flat, hashes.tolist())}) == len(set(flat)) == len(set(hashes.tolist()))


def test_long_texts_are_hashed_in_blocks_like_short_ones(monkeypatch):
    texts = pa.array(["ab cd " * 50, "x" * 700, None, "cd"])
    whole = words.hash_words(texts)
    monkeypatch.setattr(words, "BLOCK", 64)
    parts = words.hash_words(texts)
    assert (whole[0] == parts[0]).all() and (whole[1] == parts[1]).all()
