"""Token files against the tokenizers library. All texts here are made up for the tests."""

import mmap
import os
import random
import zlib
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from tagtrail.llm import token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
END = 2
ODD = [
    None, "", " ", "  ", "\n", " a", "a ", "a  b", "a \n b", "a\n b", "a\x1c b", "a \x1cb", "a \x85b",
    "a  b", "a  b", "it's  we'll 's x 's", "a   b", "1 22  333", "x" * 5000 + " y",
    "<|endoftext|> is text", "é ́e", "\U0001f600 \U0001f600", "a\t b \t c", "a ᠎b ​c",
]


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(3)
    words = ["".join(rnd.choices("aeorstné.,'9ß", k=rnd.randint(1, 9))) for _ in range(500)]
    gaps = [" "] * 20 + ["  ", "\n", "\n\n ", "\t ", "  ", "\x1c "]
    texts = ["".join(rnd.choice(words) + rnd.choice(gaps) for _ in range(rnd.randint(1, 300))) for _ in range(200)]
    texts += ODD + [" ".join(rnd.choices(words, k=60_000))]
    rnd.shuffle(texts)
    rows = [(i * 7 % 1000 - 300, t, "clash") for i, t in enumerate(texts)]
    return rows + [rows[0], (None, "no id", None), (None, None, None)]


PLAIN = Tokenizer.from_file(TOKENIZER)
PLAIN.encode_special_tokens = True


def plain_ids(text):
    return [*PLAIN.encode(text or "", add_special_tokens=False).ids, END]


def test_files_hold_all_documents_in_order(spark, rows, tmp_path):
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(5)
    path = str(tmp_path / "tokens")
    token_files.write_token_files(docs, TOKENIZER, END, path, file_bytes=20_000)
    got = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert len(list(Path(path, "documents").glob("part-*"))) > 3
    want = sorted((r[0] is not None, r[0] or 0, plain_ids(r[1])) for r in rows)
    same = sorted((r.doc_id is not None, r.doc_id or 0, np.frombuffer(r.ids, "<u4").tolist()) for r in got)
    assert same == want
    assert [r.doc_id or -999 for r in got] == sorted(r.doc_id or -999 for r in got)
    starts = np.cumsum([0, *(r.n_tokens for r in got)])
    assert [r.start for r in got] == starts[:-1].tolist()


def test_one_document_is_read_from_a_memory_map(spark, rows, tmp_path):
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    path = tmp_path / "tokens"
    token_files.write_token_files(docs, TOKENIZER, END, str(path))
    (dictionary,) = (p.read_bytes()[:-1] for p in path.glob("dictionary/part-*"))
    (name,) = path.glob("documents/part-*")
    with open(name, "rb") as file, mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ) as content:
        opened = token_files.TokenFile(content[:], dictionary)
        for i in range(2, 12):
            same = [plain_ids(r[1]) for r in rows if r[0] == opened.index[i]["doc_id"]]
            assert opened.read(i).tolist() in same
        with pytest.raises(ValueError, match="another dictionary"):
            token_files.TokenFile(content[:], dictionary + b"x")


@pytest.mark.parametrize("texts", [[], [None], ["same text"] * 30])
def test_few_or_equal_documents(spark, tmp_path, texts):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    path = str(tmp_path / "tokens")
    token_files.write_token_files(docs, TOKENIZER, END, path)
    got = {r.doc_id: zlib.crc32(r.ids) for r in token_files.read_token_files(spark, path).collect()}
    assert got == {i: zlib.crc32(np.array(plain_ids(t), "<u4").tobytes()) for i, t in enumerate(texts)}
