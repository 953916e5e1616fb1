import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from lutetia.llm import packing, token_files, tokens
from lutetia.session import new_work_path

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = ["", None, "one", " two  spaces", "tab\t and \n new\n\n  line ", "it's 1,000 ## <|endoftext|> here", " no break   x",
         "été naïve \U0001f600 x", "a \x1cb \x85 c", "word " * 3000, "x" * 5000, "   ", " '", "# #"]


def expected_ids(text):
    return Tokenizer.from_file(PATH).encode(text or "", add_special_tokens=False).ids + [2]


def test_word_by_word_encoding_is_exact():
    encoder = tokens.Encoder(PATH, 2)
    for _ in range(2):
        for text, ids in zip(TEXTS, encoder.encode(TEXTS)):
            assert np.frombuffer(ids, "<u4").tolist() == expected_ids(text), text


def test_words_join_their_units_exactly():
    # Made-up texts: letters, marks, digits and spaces in random order.
    rng = np.random.default_rng(2)
    parts = ["word", "B", "é", "'s", "'", "1", "²", "中", "\u0301", " ", " ", "  ", "\n", "\t", "_", ".", "\u3000", "\x1c", "<|endoftext|>"]
    texts = ["".join(rng.choice(parts, 12)) for _ in range(2000)]
    whole = Tokenizer.from_file(PATH).encode_batch(texts, add_special_tokens=False)
    for text, ids, right in zip(texts, tokens.Encoder(PATH, 2).encode(texts), whole):
        assert np.frombuffer(ids, "<u4").tolist() == right.ids + [2], text


def test_new_words_of_letters_are_merged_without_a_split():
    encoder, split = tokens.Encoder(PATH, 2), []
    ids = encoder._ids
    encoder._ids = lambda texts: split.extend(texts) or ids(texts)
    encoder.encode(["one two three, été.\nfour 12"])
    assert sorted(filter(None, split)) == [" 12", ",", ".\n", "one"]


def test_texts_are_encoded_in_short_ranges():
    texts = ["x" * 600_000, None, "y" * 600_000, "z" * 3_000_000, "w"]
    assert tokens.slices(texts) == [(0, 3), (3, 4), (4, 5)]


def test_token_files_round_trip(spark):
    rows = [(len(TEXTS) - i, t, i) for i, t in enumerate(TEXTS)] + [(None, "null id", 0), (3, "again", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part int")
    index = token_files.write_token_files(docs, new_work_path(spark, "tokens"), PATH, length=16, rows=4)
    found = sorted(token_files.read_token_files(index).collect(), key=lambda r: r["start"])
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    assert [r["doc_id"] for r in found] == [r[0] for r in ordered]
    start = 0
    for row, (_, text, _) in zip(found, ordered):
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert (row["start"], row["n_tokens"], ids) == (start, len(ids), expected_ids(text))
        start += len(ids)
    for name, total in index.groupBy("file").sum("n_tokens").collect():
        file = token_files.SequenceFile(name)
        assert len(file.sequence(0)) == 16 and not file.sequence(0).flags.owndata
        assert file.mask(0).sum() == min(total, 16)
    assert token_files.encode_corpus(spark, docs.limit(0), PATH).count() == 0


def test_packing_keeps_every_token_and_fills_sequences(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS * 20)], "doc_id long, text string, ids string").coalesce(1)
    pieces = packing.pack_documents(docs, PATH).toPandas()
    for doc, text in enumerate(TEXTS):
        own = pieces[pieces.doc_id == doc].sort_values("piece")
        assert b"".join(own.ids) == np.array(expected_ids(text), "<u4").tobytes()
        assert (own.length.iloc[1:] == 1024).all() and own.start.tolist() == (own.length.cumsum() - own.length).tolist()
    placed = pieces.sort_values(["sequence_id", "offset"])
    assert (placed.groupby("sequence_id").length.cumsum() - placed.length == placed.offset).all()
    assert placed.groupby("sequence_id").length.sum().max() <= 1024
    # Two pieces of more than half a sequence never share one.
    assert placed.sequence_id.nunique() <= max(np.ceil(placed.length.sum() / 1024), (placed.length > 512).sum()) + 1
    assert packing.pack_documents(docs.limit(0), PATH).count() == 0


def test_best_fit_meets_every_capacity():
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 60, 3000)
    capacity = packing.Capacity(100, 5, 4000)
    sequence, offset = packing.best_fit(lengths, capacity)
    for load, most in ((lengths, 100), (np.ones(3000), 5), (lengths ** 2, 4000)):
        assert np.bincount(sequence, load).max() <= most
    order = np.lexsort((offset, sequence))
    ends = offset[order] + lengths[order]
    same = sequence[order][1:] == sequence[order][:-1]
    assert (offset[order][1:][same] == ends[:-1][same]).all()
    with pytest.raises(ValueError):
        packing.best_fit(np.array([101]), capacity)


def test_checksum_of_ids_matches(spark):
    ids = np.array(expected_ids("one two"), "<u4").tobytes()
    assert spark.createDataFrame([(bytearray(ids),)], "ids binary").selectExpr("crc32(ids)").first()[0] == zlib.crc32(ids)
