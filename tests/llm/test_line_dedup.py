import re
from collections import defaultdict

from tunelake.llm.line_dedup import deduplicate_lines


def _key(line: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))


def _expected(rows, min_chars=20, min_docs=3):
    holders = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            if len(_key(line)) >= min_chars:
                holders[_key(line)].add(doc_id)
    out = {}
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders.get(_key(x), ())) < min_docs or max(holders[_key(x)]) == doc_id]
        out[doc_id] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def test_matches_brute_force(odd_docs, odd_rows):
    for batches in (1, 4):
        found = deduplicate_lines(odd_docs, batches=batches, fanout=2).collect()
        got = {r.document.doc_id: (r.kept_text or "", r.n_lines, r.n_dropped) for r in found}
        assert got == _expected(odd_rows)
    assert any(dropped for _, _, dropped in got.values())


def test_keeps_the_whole_input_row(odd_docs, odd_rows):
    found = deduplicate_lines(odd_docs).select("document.*")
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, odd_rows))


def test_repeated_rows_missing_ids_and_no_rows(broken_docs, no_docs):
    assert deduplicate_lines(broken_docs).count() == broken_docs.count()
    assert deduplicate_lines(no_docs).count() == 0
