"""Licence notices and personal data. All names, numbers and addresses are made up for the tests."""

from backtrack.llm.licenses import NOTICES, find_notices
from backtrack.llm.personal_data import find_personal_data

SCHEMA = "doc_id INT, text STRING, spans STRING, row INT"


def test_phrases_and_altered_notices(spark):
    notice = """Redistribution and use in source and binary forms, with or without any modification, are
        permitted provided that the following conditions are met"""
    rows = [(1, "x All rights reserved, all RIGHTS reserved", "", 1), (2, None, "", 1), (3, notice, "", 1), (4, "rights all", "", 1),
            (4, "cc-by", "", 1)]
    found = find_notices(spark.createDataFrame(rows, SCHEMA)).collect()
    told = sorted((r.doc_id, r.n_words, [(s.label, s.start) for s in r.spans]) for r in found)
    assert told == [(1, 7, [("reserved", 1), ("reserved", 4)]), (2, 0, []), (3, 22, [("bsd", 0)]), (4, 2, []), (4, 2, [("cc-by", 0)])]


def test_creative_commons_wordings(spark):
    texts = ["This work is licensed under a Creative Commons Attribution 4.0 International License",
             "licensed under the Creative Commons Attribution 4.0 licence",
             "under a Creative Commons Attribution-ShareAlike 4.0 International License",
             "under a Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported License", "creative attribution"]
    found = find_notices(spark.createDataFrame([(i, t, "", 1) for i, t in enumerate(texts)], SCHEMA)).collect()
    told = {r.doc_id: {s.label for s in r.spans} for r in found}
    assert told == {0: {"cc-by"}, 1: {"cc-by"}, 2: {"cc-by", "cc-by-sa"}, 3: {"cc-by", "cc-by-nc", "cc-by-nc-nd"}, 4: set()}


def test_neighbouring_diagonals_vote_together(spark):
    notice = next(n for n in NOTICES if n.label == "bsd" and not n.phrase)
    parts = notice.text.split()
    # A word put in after every fourth one leaves three votes to each diagonal.
    altered = " ".join(w + " really" * (i % 4 == 3) for i, w in enumerate(parts))
    rows = [(1, altered, "", 1), (2, f"{notice.text}. {notice.text}", "", 1)]
    found = find_notices(spark.createDataFrame(rows, SCHEMA), (notice,), coverage=0.7).collect()
    assert {r.doc_id: [s.start for s in r.spans] for r in found} == {1: [0], 2: [0, len(parts)]}


def test_checksums_context_and_places(spark):
    text = "𝒳 a.b@example.com 10.0.0.256 10.0.0.25 4111 1111 1111 1111 4111 1111 1111 1112 +1 (555) 010-9999"
    rows = [(1, text, "", 1), (2, None, "", 1), (3, "IBAN GB82 WEST 1234 5698 7654 32", "", 1), (4, "123-45-6789", "", 1),
            (5, "ssn 123-45-6789", "", 1), (6, "1" * 30000 + "a" * 30000, "", 1)]
    found = find_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()
    told = {r.doc_id: [(s.kind, (rows[r.doc_id - 1][1])[s.start:s.end]) for s in r.spans] for r in found}
    assert told[1][0] == ("email", "a.b@example.com") and ("phone", "+1 (555) 010-9999") in told[1]
    assert ("ip", "10.0.0.25") in told[1] and ("ip", "10.0.0.256") not in told[1]
    assert told[3] == [("iban", "GB82 WEST 1234 5698 7654 32")]
    assert told[2] == told[4] == told[6] == [] and told[5] == [("ssn", "123-45-6789")]


def test_ibans_end_at_their_countrys_length(spark):
    german, british = "DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"
    texts = [f"{german} Bank", f"{british} BIC ABCD", f"{british} 2024", f"{german} {british} {german}", f"SE10 {british}",
             f"{german}7 X"]
    found = find_personal_data(spark.createDataFrame([(i, t, "", 1) for i, t in enumerate(texts)], SCHEMA)).collect()
    told = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.spans if s.kind == "iban"] for r in found}
    assert told == {0: [german], 1: [british], 2: [british], 3: [german, british, german], 4: [british], 5: []}


def test_context_reaches_past_other_matches(spark):
    texts = ["SSN 123-45-6789, 987-65-4321", "123-45-6789, 987-65-4321 (SSN)", "ssn" + " " * 37 + "123-45-6789",
             "ssn" + " " * 38 + "123-45-6789", "𝒳" * 50 + " 123-45-6789 ssn", "12,34,56,ssn,78,123-45-6789"]
    found = find_personal_data(spark.createDataFrame([(i, t, "", 1) for i, t in enumerate(texts)], SCHEMA)).collect()
    told = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.spans if s.kind == "ssn"] for r in found}
    one, two = "123-45-6789", "987-65-4321"
    assert told == {0: [one, two], 1: [one, two], 2: [one], 3: [], 4: [one], 5: [one]}
