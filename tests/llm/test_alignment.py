"""Aligned tokenizers against plain loops over all token pairs. All texts are made up for the test."""

import hashlib
import os
from collections import Counter, defaultdict

from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from basketflow.llm import alignment
from basketflow.llm.token_counts import read_tokenizer

TEXTS = [
    None,
    "",
    " ",
    "a",
    "The quick brown fox",
    "The quick brown fox",
    "  two  spaces\n\n  and\tlines \r\n end  ",
    "special <|endoftext|> and </s> or <s> <0x0A> strings",
    "naïve café über straße ñandú — “quotes” … ½ ﬁ",
    "日本語のテキスト 🙂🙂 emoji",
    "a word mark ▁ inside",
    "wide space here",
    "x" * 5000,
    "1234567890 " * 300,
]


def _tokens(text):
    """Ids of both tokenizers with the bytes that each covers."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    alphabet = alignment.byte_alphabet()
    encoded = first.encode(" " + text, add_special_tokens=False)
    a = [(i, bytes(alphabet[c] for c in token)) for i, token in zip(encoded.ids, encoded.tokens)]
    b = []
    for i in second.encode(text):
        piece = second.id_to_piece(i)
        b.append((i, bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()))
    whole = (" " + text).encode()
    same = all(b"".join(piece for _, piece in side) == whole for side in (a, b))
    return (_spans(a), _spans(b)) if text and same else ([], [])


def _spans(tokens):
    out, at = [], 0
    for i, piece in tokens:
        out.append((i, at, at + len(piece)))
        at += len(piece)
    return out


def _expected(texts):
    links, groups, sizes = [], [], []
    for text in texts:
        a, b = _tokens(text or "")
        links.append([(i, j) for i, s, e in a for j, t, f in b if s < f and t < e])
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        parts = [
            ["".join(",".join(str(i) for i, _, e in side if low < e <= high)) for side in (a, b)] for low, high in zip([0, *cuts], cuts)
        ]
        groups.append(";".join("|".join(p) for p in parts))
        sizes.append((len(a), len(b), len(cuts)))
    documents = Counter(pair for found in links for pair in set(found))
    most = defaultdict(int)
    for (i, _), n in documents.items():
        most[i] = max(most[i], n)
    for size, found, text in zip(sizes, links, groups):
        best = sum(documents[pair] == most[pair[0]] for pair in found)
        digest = hashlib.sha256(text.encode()).hexdigest() if text else ""
        yield (*size, len(found), best, sum(documents[pair] for pair in found), digest)


def test_alignments_match_plain_loops(spark, scratch):
    rows = [(i, text, "clash") for i, text in enumerate(TEXTS)]
    folder = f"{scratch}/aligned"
    spark.createDataFrame(rows, "doc_id long, text string, row string").repartition(3).write.parquet(f"{folder}/documents.parquet")
    found = {r.doc_id: tuple(r)[1:] for r in alignment.document_alignments(spark, folder).collect()}
    assert found == dict(enumerate(_expected(TEXTS)))


def test_repeated_rows_null_ids_and_empty_tables(spark):
    tokenizers = read_tokenizer("byte_bpe_50k.json")[0], alignment.read_model("piece_bpe_32k.model")
    docs = spark.createDataFrame([(1, "same text"), (1, "same text"), (None, "same text"), (None, None)], "doc_id long, text string")
    scored = alignment.score_alignments(alignment.align_texts(docs, *tokenizers))
    found = [(r.doc_id, r.groups, r.n_best, r.count_sum) for r in scored.orderBy(F.asc_nulls_last("doc_id"), F.desc("n_a")).collect()]
    assert found[0] == found[1] and found[2][1:] == found[0][1:] and found[0][3] == 3 * found[0][2]
    assert found[3] == (None, "", 0, 0)
    assert alignment.score_alignments(alignment.align_texts(docs.where("false"), *tokenizers)).count() == 0
