"""Token totals stay equal to a fresh count through inserts, deletes, revisions and repeated commits."""

from __future__ import annotations

import base64

from tidemark.llm.token_counts import TokenTotals, count_tokens


def test_signed_batches(spark, scratch):
    ranks = f"{scratch}/bytes.tiktoken"  # a vocabulary of single bytes, so that tokens are bytes
    with open(ranks, "wb") as file:
        file.writelines(base64.b64encode(bytes([b])) + b" %d\n" % b for b in range(256))
    schema = "doc_id long, text string, source string, lang string, tokens string"
    count = lambda rows: count_tokens(spark.createDataFrame(rows, schema), ranks, "bytes")
    first = count([(1, "abc", "s", "en", ""), (2, "é", "s", "en", ""), (3, None, None, None, ""), (4, "", "t", "de", "")])
    totals = TokenTotals(spark, f"{scratch}/totals")
    assert totals.commit("a", inserted=first)
    assert not totals.commit("a", inserted=first)
    assert totals.commit("b", inserted=count([(1, "abcdef", "s", "en", "")]), deleted=first.where("doc_id in (1, 4)"))
    got = {(r.source, r.lang, r.tokenizer): (r.documents, r.tokens) for r in totals.totals().collect()}
    assert got == {("s", "en", "bytes"): (2, 8), (None, None, "bytes"): (1, 0)}
