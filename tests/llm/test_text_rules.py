"""Quality rules, personal data, licences and mixing on small made-up texts."""

import re

from pyspark.sql import functions as F

from trellis.llm import licences, mixing, pii, quality

PROSE = "The committee met on Monday to discuss the plan for the new library and to hear from the people who will use it. "
ODD = [(None, None), (-1, ""), (-2, " \n\t "), (-3, "x" * 50_000), (-3, "x" * 50_000)]


def frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


def base(text):
    """The measures by a plain loop."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\x0b\x0c\r")]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_quality_measures_equal_a_plain_loop(spark):
    texts = [PROSE * 3, "a b c a b c a", "one\n\none\n one\n", "é𝒳 ### <b> x", "a a a a"]
    rows = frame(spark, ODD + list(enumerate(texts)))
    for r in quality.measure(rows, keep=("doc_id", "text")).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == base(r.text)


def test_quality_keeps_prose_and_its_columns(spark):
    good = " ".join(f"the hall{i} of day{i} and" for i in range(20))
    docs = frame(spark, ODD + [(1, good), (2, "### $$$ " * 80)]).withColumn("n_words", F.lit("own"))
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns and [(r.doc_id, r.n_words) for r in kept.collect()] == [(1, "own")]
    assert quality.keep_good(docs.limit(0)).count() == 0


def test_personal_data_is_found_and_replaced(spark):
    # All addresses and numbers are made up for the test.
    text = "é write a.b@c.de%x@y.zz or +1 (555) 010-9999, card 4111 1111 1111 1111, not 4111 1111 1111 1112; 10.0.0.1 999.1.1.1; GB82 WEST 1234 5698 7654 32; ssn 123-45-6789"
    docs = frame(spark, ODD + [(1, text)]).withColumn("n_chars", F.length("text").cast("long"))
    found = {r.doc_id: r.spans for r in pii.find_spans(docs).collect()}
    assert [(s.kind, text[s.start : s.end]) for s in found[1]] == [
        ("email", "a.b@c.de"), ("email", "%x@y.zz"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999"),
        ("iban", "GB82 WEST 1234 5698 7654 32"), ("ssn", "123-45-6789"),
    ]
    clean = {r.doc_id: r for r in pii.redact(docs).collect()}
    assert clean[1].text.startswith("é write <EMAIL><EMAIL> or <PHONE>, card <CARD>, not 4111") and clean[1].n_chars == len(clean[1].text)
    assert clean[None].text is None and clean[-3].text == "x" * 50_000
    assert pii.redact(docs.limit(0)).count() == 0


def test_licence_notices_are_told_from_other_sentences(spark):
    mit = """MIT License

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""
    apache = 'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in compliance with the License.'
    found_in = [
        ("mit", "Intro.\nReleased under the MIT License.\n" + PROSE), ("cc-by-nc", "Licensed under CC BY-NC 4.0."), ("mit", mit), ("apache", apache),
        ("agpl", "This work is licensed under the GNU Affero General Public License, version 3."), ("agpl", "Licensed under the GNU Affero General Public License v3."),
        ("gpl", "This work is licensed under the GNU General Public License, version 3."), ("isc", "Released under the ISC License."),
    ]
    none_in = [
        "A driving licence costs money in the city.", PROSE, "This project is not licensed under the terms of the MIT license.",
        "The library is no longer licensed under the Apache License, Version 2.0.", "It was never released under the MIT License.",
    ]
    rows = list(enumerate([t for _, t in found_in] + none_in, 1))
    docs = frame(spark, ODD + rows).withColumn("family", F.lit("own"))
    found = [(r.doc_id, r.family) for r in licences.scan(docs).collect()]
    assert sorted(found) == [(i, family) for i, (family, _) in enumerate(found_in, 1)]
    assert licences.scan(docs.limit(0)).count() == 0


def test_rates_bring_domains_to_their_targets(spark):
    rows = [(i, PROSE + ("badword " * 3 if i % 4 == 0 else "") + f"item{i}") for i in range(80)]
    docs = frame(spark, rows)
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(60)] + [(61, None, None)], "doc_id long, quality int, toxic int")
    mixed = mixing.mix(docs, labels).toPandas()
    share = lambda c: (mixed[c] * mixed.rate * mixed.tokens).sum() / mixed.tokens.sum()
    assert len(mixed) == 80 and (mixed.rate >= 0).all()
    assert abs(share("p_clean") - 0.97) < 0.03 and abs(share("p_toxic") - 0.01) < 0.03
    copies = mixing.remix(docs, labels)
    assert copies.columns == docs.columns and copies.where("doc_id % 4 != 0").select("doc_id").distinct().count() == 60
    assert mixing.mix(docs.limit(0), labels).count() == 0


def test_toxic_words_of_a_small_language_count(spark):
    # Made-up insults: each German one stands in a few texts only, far below the share of the English one.
    german = [f"schimpf{k}" for k in range(10)]
    toxic = [PROSE + "badword"] * 150 + ["Der Rat traf sich am Montag " + " ".join(german[(i + k) % 10] for k in range(4)) for i in range(15)]
    clean = [PROSE] * 300 + ["Der Rat traf sich am Montag und sprach lange davon"] * 60
    docs = frame(spark, list(enumerate(toxic + clean)))
    # Five German texts with insults carry no label.
    labels = spark.createDataFrame([(i, 1, int(i < 165)) for i in range(525) if not 160 <= i < 165], "doc_id long, quality int, toxic int")
    found = {r.doc_id: r.p_toxic for r in mixing.mix(docs, labels).collect()}
    assert min(found[i] for i in range(160, 165)) > 0.5 > max(found[i] for i in range(165, 525))


def test_rates_meet_the_targets_of_rare_domains(spark, caplog):
    columns = "tokens long, p_clean double, p_low double, p_toxic double"
    share = lambda rows, d: rows.agg(F.sum(F.col("tokens") * F.col("rate") * F.col(f"p_{d}")) / F.sum("tokens")).first()[0]
    rare = spark.createDataFrame([(9850, 1.0, 0.0, 0.0), (100, 0.0, 1.0, 0.0), (50, 0.0, 0.0, 1.0)], columns)
    mixed = rare.withColumn("rate", mixing.fit_rates(rare, mixing.TARGETS))
    assert all(abs(share(mixed, d) - target) < 1e-5 for d, target in mixing.TARGETS.items()) and not caplog.records
    # No text is toxic, so that target is out of reach; the others are still met.
    none = spark.createDataFrame([(9000, 1.0, 0.0, 0.0), (1000, 0.0, 1.0, 0.0)], columns)
    mixed = none.withColumn("rate", mixing.fit_rates(none, mixing.TARGETS))
    assert abs(share(mixed, "clean") - 0.97) < 1e-5 and abs(share(mixed, "low") - 0.02) < 1e-5
    assert [r.args[0] for r in caplog.records] == ["toxic"]


def test_account_numbers_end_where_their_country_says(spark):
    # Sample account numbers from public documentation, not real ones.
    number = "DE89 3704 0044 0532 0130 00"
    docs = frame(spark, [(i, f"Pay to {number}{after}") for i, after in enumerate(["", " BIC COBADEFF", " EUR", " 2024", " GB82 WEST 1234 5698 7654 32"])])
    found = {r.doc_id: r.text for r in pii.redact(docs).collect()}
    assert found == {0: "Pay to <IBAN>", 1: "Pay to <IBAN> BIC COBADEFF", 2: "Pay to <IBAN> EUR", 3: "Pay to <IBAN> 2024", 4: "Pay to <IBAN> <IBAN>"}


def test_context_holds_for_every_entry_of_a_list(spark):
    # All numbers are made up for the test.
    numbers = [f"{200 + i}-45-6789" for i in range(12)]
    texts = ["SSN: " + ", ".join(numbers), "SSN 123-45-6789 replaces 219-09-9999", "Parts 123-45-6789, 219-09-9999", "SSN 123-45-6789. " + "Part of another order " * 3 + "219-09-9999"]
    found = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.spans] for r in pii.find_spans(frame(spark, list(enumerate(texts)))).collect()}
    assert found == {0: numbers, 1: ["123-45-6789", "219-09-9999"], 2: [], 3: ["123-45-6789"]}


def test_many_telling_words_make_one_expression(spark, monkeypatch):
    # Made-up words with every character that SQL text treats apart.
    groups = {3: ["it's", "back\\slash", "${name}", '"'], 5: [f"word{i}" for i in range(3000)]}
    client, calls = spark.sparkContext._gateway._gateway_client, []
    send = client.send_command
    monkeypatch.setattr(client, "send_command", lambda *a, **k: calls.append(1) or send(*a, **k))
    evidence = mixing._evidence(groups).alias("evidence")
    assert len(calls) < 100
    rows = [(["it's", "it's", "none"],), (["back\\slash", "${name}"],), (['"', "word7"],), ([],)]
    assert [r.evidence for r in spark.createDataFrame(rows, "_words array<string>").select(evidence).collect()] == [1, 2, 3, 0]
