"""Token id files against the vocabulary's own library, document by document."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from reelstack.llm.token_files import encoder, read_token_files, write_token_files

TEXTS = [
    None, "", "   \n\n ", "one", "Don't stop,  it's 12.5 km.\tÉcole école J̌", "a<|endoftext|>b <|ENDOFTEXT|> <|",
    "tab\tand no-break space 　 中文字 \U0001f600\U0001f600 x\x1cy", "word " * 50_000, "x" * 5_000, "one",
]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_the_library(name):
    library = Tokenizer.from_file(path(name))
    for _ in range(2):
        flat, counts = encoder(path(name))(pa.array(TEXTS, pa.string()))
        got = np.split(flat, np.cumsum(counts))[:-1]
        assert [x.tolist() for x in got] == [library.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def test_round_trip(spark, scratch_dir):
    library = Tokenizer.from_file(path("word_bpe_49k.json"))
    rows = [(3 * i - 4, t, "x") for i, t in enumerate(TEXTS)] + [(None, "no id", "x"), (5, "again", "x"), (5, "again", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string").repartition(3)
    write_token_files(docs, scratch_dir + "/ids", path("word_bpe_49k.json"), end_id=2, file_docs=4)
    got = sorted(read_token_files(spark, scratch_dir + "/ids").collect(), key=lambda r: r["start"])
    numbers = [r["doc_id"] for r in got]
    assert numbers == sorted(numbers, key=lambda x: (x is not None, x))
    start = 0
    for row in got:
        assert row["start"] == start
        start += len(row["ids"])
        assert row["n_ids"] == len(row["ids"]) and row["ids"][-1] == 2
        assert row["crc"] == zlib.crc32(np.array(row["ids"], "<u4").tobytes())
    want = sorted((str(i), [*library.encode(t or "", add_special_tokens=False).ids, 2]) for i, t, _ in rows)
    assert sorted((str(r["doc_id"]), r["ids"]) for r in got) == want

    some = read_token_files(spark, scratch_dir + "/ids", doc_ids=[5, 8, 1_000]).collect()
    assert sorted(map(tuple, some)) == sorted(tuple(r) for r in got if r["doc_id"] in (5, 8))


def test_damage_is_found_and_empty_tables_work(spark, scratch_dir):
    docs = spark.createDataFrame([(1, "some words here")], "doc_id long, text string")
    write_token_files(docs, scratch_dir + "/a", path("word_bpe_49k.json"))
    name = next(f"{scratch_dir}/a/{x}" for x in os.listdir(scratch_dir + "/a") if x.endswith(".ids"))
    data = bytearray(open(name, "rb").read())
    data[45] ^= 255
    open(name, "wb").write(data)
    with pytest.raises(Exception):
        read_token_files(spark, scratch_dir + "/a").collect()
    write_token_files(docs.limit(0), scratch_dir + "/b", path("word_bpe_49k.json"), end_id=2)
    assert read_token_files(spark, scratch_dir + "/b").count() == 0
