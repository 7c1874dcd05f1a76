"""Token alignment against plain dictionaries of ends, with the public tokenizers in TOKENIZER_DIR."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerlake.llm import token_alignment
from ledgerlake.llm.token_alignment import align_tokens, alignment_summary

# Made-up texts, some with white space, control characters and marks that tokenizers treat specially.
TEXTS = [
    None, "", " ", "a", "The annual report, restated.", "the the THE", "été — naïve ☃ 𝔘nicode", "two  spaces\n\n\tand tabs ",
    "ends of text <|endoftext|> </s> <s> ▁ marks", "\x00nul", "１２３ ﬁne", "x" * 300, "word " * 400, " " * 60_000 + "far",
]


def plain(texts):
    """Groups, and id pairs of links, for each text."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    for text in texts:
        whole = " " + (text or "")
        a = first.encode(whole, add_special_tokens=False)
        b = second.encode(text or "")
        pieces = [second.id_to_piece(i).replace("▁", " ") for i in b]
        b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.encode() for i, p in zip(b, pieces)]
        if not text or b"".join(b_bytes) != whole.encode():
            yield [], []
            continue
        letters = token_alignment._byte_letters()
        a_bytes = [bytes(letters[c] for c in token) for token in a.tokens]
        assert b"".join(a_bytes) == whole.encode()
        ends = []
        for parts in (a_bytes, b_bytes):
            total, found = 0, {}
            for i, part in enumerate(parts):
                total += len(part)
                found[total] = i
            ends.append(found)
        groups, links, at = [], [], (0, 0)
        for end in sorted(ends[0].keys() & ends[1].keys()):
            to = ends[0][end] + 1, ends[1][end] + 1
            groups.append((a.ids[at[0] : to[0]], b[at[1] : to[1]]))
            links.append((a.ids[to[0] - 1], b[to[1] - 1]))
            at = to
        yield groups, links


@pytest.mark.parametrize("broadcast", [0, token_alignment.BROADCAST_PAIRS])
def test_groups_and_links_equal_dictionaries(spark, monkeypatch, broadcast):
    monkeypatch.setattr(token_alignment, "BROADCAST_PAIRS", broadcast)
    texts = TEXTS + TEXTS[:7]
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in enumerate(texts)], "doc_id long, text string, a int, links int")
    wanted = list(plain(texts))
    total = Counter(pair for _, links in wanted for pair in links)
    most = defaultdict(int)
    for (_, b), n in total.items():
        most[b] = max(most[b], n)
    found = {row.doc_id: row for row in alignment_summary(docs).collect()}
    assert len(found) == len(texts)
    for i, (groups, links) in enumerate(wanted):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        assert tuple(found[i]) == (
            i, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
            sum(total[pair] == most[pair[1]] for pair in links), sum(total[pair] for pair in links),
            hashlib.sha256(written.encode()).hexdigest() if groups else "",
        ), texts[i]


def test_groups_are_written_out(spark):
    docs = spark.createDataFrame([(7, "The report")], "doc_id long, text string")
    row = align_tokens(docs).first()
    (groups, _), = plain(["The report"])
    assert row.groups == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
    assert alignment_summary(docs.limit(0)).count() == 0
