"""Problems named in comments, and questionnaires as records (all texts are made up for the tests)."""

from __future__ import annotations

from pathlib import Path
from oncaudit.plans.export import export_questionnaires
from tests.builders import CFG, World, ts


def test_questionnaires_come_back_from_their_files(spark, tmp_path):
    w = World()
    doc = w.document(w.visit("2020-03-05 10:00"), "2020-03-05 11:00:00.123456", name="  Name  \n")
    w.document(w.visit("2020-03-05 10:00"), "2020-03-05 11:00")  # without questions
    scores = w.answer(doc, "score", "b", "B", "é", "\U0001F600", "～", "b", None, " b\r\n")
    w.answer(doc, "score", client=99)
    text = w.answer(doc, "comment", ' "two"\nlines\u0085 ')
    w.values.append((scores, 99, "of another client", ts("2020-03-05 11:00")))
    for _ in range(2):  # a second export leaves the first as it is
        rows = export_questionnaires(w.sources(spark), str(tmp_path)).collect()
    (row,) = rows
    assert (row.document_id, row.document_name, row.created_ts) == (doc, "  Name  \n", ts("2020-03-05 11:00:00.123456"))
    assert [tuple(i) for i in row["items"]] == [
        (scores, CFG.score_item, [" b\r\n", "B", "b", "é", "～", "\U0001F600"], None),
        (scores + 1, CFG.score_item, [], None), (text, CFG.comment_item, [], ' "two"\nlines\u0085 ')]
    files = sorted(Path(tmp_path).glob("v=*/*.json"))
    assert len({f.parent for f in files}) == 2
    assert sum(f.read_bytes().count(b"\n") for f in files) == 2
