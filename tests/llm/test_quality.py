"""Quality counts against a plain version, and what the tokenizer bands reject."""

import base64
import random
import re
import string

from reelstack.llm import fertility
from reelstack.llm.queries import tokenizer_path

SCHEMA = "doc_id long, text string, lang string, length string, own string"
WORDS = """the of and to in a is that for it was on are as with his they at be this from have or by one had
not but what all were when we there can an your which their said if do will each about how up out them then she
many some so these would other into has more her two like him see time could no make than first been its who now
people my made over did down only way find use may water long little very after words called just where most know
""".split()


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)), len(repeated),
    )


def test_counts_and_bands(spark):
    draw = random.Random(8)

    def sentence():
        return " ".join(draw.choices(WORDS, k=draw.randrange(6, 15))).capitalize() + "."

    texts = ["\n".join(sentence() for _ in range(draw.randrange(12, 60))) for _ in range(300)]
    # Junk made up for the test: random letters, encoded bytes, and words set among symbols.
    junk = [
        " ".join("".join(draw.choices(string.ascii_lowercase, k=draw.randrange(2, 10))) for _ in range(200)),
        " ".join(base64.b64encode(draw.randbytes(57)).decode() for _ in range(60)),
        " | ".join(draw.choice(WORDS) + "%%%$$$"[draw.randrange(5):] for _ in range(200)),
    ]
    odd = [None, "", " \n\t", "é ü\n\né ü\x0b#", "one two three one two three", "word " * 20_000, texts[0]]
    rows = [(i, t, "en", "x", "y") for i, t in enumerate(texts + junk + odd)]
    # Too few texts of a language to tell what is usual in it.
    rows += [(1_000, junk[0], "xx", None, None), (1_001, texts[1], None, None, None)]
    got = {r["doc_id"]: r for r in fertility.score_quality(spark.createDataFrame(rows, SCHEMA), tokenizer_path()).collect()}
    assert len(got) == len(rows)
    for i, text, *_ in rows:
        r = got[i]
        if text is None or len(text) < 50_000:
            assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(text)
        assert r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words)
        assert not (r.base_failed and r.kept)
    kept = [got[i].kept for i in range(300) if not got[i].base_failed]
    assert len(kept) > 250 and sum(kept) >= 0.97 * len(kept)
    for i in range(300, 303):
        assert not got[i].base_failed and not got[i].kept
    assert got[1_000].kept and got[1_001].kept
