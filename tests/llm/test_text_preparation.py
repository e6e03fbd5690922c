"""Text preparation on small built tables; all texts are made up for these tests."""

import datetime as dt
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kedai.llm import contamination, linear, mixing, pseudonyms, quality, revisits, sharding, shingle_join, toxicity, weak_labels, wrappers, words

DOCS = "doc_id long, text string, lang string, source string, extra string"


def prose(seed, size=120):
    draw = np.random.default_rng(seed)
    return " ".join("".join(chr(97 + c) for c in draw.integers(0, 26, draw.integers(3, 8))) for _ in range(size))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, prose(i), "en", "a", "x") for i in range(20)]
    changed = prose(3).split()
    changed[50] = "other"
    rows += [(30, prose(3), "en", "b", None), (31, " ".join(changed), None, None, "x"), (32, None, "en", "a", "x"), (33, "", "en", "a", "x"),
             (34, "one two", "en", "a", "x"), (4, prose(4), "en", "a", "x"), (None, prose(77), "en", "a", "x"), (35, prose(5) + " " + prose(99, 30_000), "en", "a", "x")]
    return spark.createDataFrame(rows, DOCS)


def test_word_hashes_match_words_across_slices():
    texts = pa.array(["Ab  cd\tab", None, "", "é ab", "x" * 3_000_000 + " ab"])
    found, bounds = words.word_hashes(texts, words.SPACED)
    assert np.diff(bounds).tolist() == [3, 0, 0, 2, 2]
    assert found[0] == found[2] == found[4] == found[6] and len(set(found.tolist())) == 4


def test_word_beginnings_count_once_and_cost_no_further_pass(monkeypatch):
    passes, read = [], words._bytes_of
    monkeypatch.setattr(words, "_bytes_of", lambda texts: passes.append(len(texts)) or read(texts))
    texts = ["Wonderful wonder, wonders", None, "", "abcde abcdef é", "abcde"]
    found = linear.word_buckets(pa.array(texts), stems=(5, 6))
    # Once to cut the column into slices and once to hash it.
    assert passes == [5, 5]
    begun = [" ".join({w[:k] for w in re.findall("[a-zé]+", (t or "").lower()) for k in (5, 6, None)}) for t in texts]
    assert [b.tolist() for b in found] == [b.tolist() for b in linear.word_buckets(pa.array(begun))]
    assert [len(b) for b in found] == [4, 0, 0, 3, 1]


def test_only_text_like_the_benchmark_is_sorted(monkeypatch):
    ordered, order = [], contamination.suffix_order
    monkeypatch.setattr(contamination, "suffix_order", lambda text, depth: ordered.append(len(text)) or order(text, depth))
    items = [(k, words.word_hashes(pa.array([t]), words.PLAIN)[0]) for k, t in enumerate([" ".join(prose(7).split()[20:35]), "one two"])]
    # Matches that touch are one match, also where no item has the words at the border side by side.
    texts = pa.array([*(prose(i, 2000) for i in range(20)), prose(7), "so one two one two"])
    counts, found = contamination.matches_in(texts, items, contamination.prepared(items))
    assert counts[-1] == 5 and found[-1] == [{"item_id": 1, "start": 1, "length": 4}]
    assert found[-2] == [{"item_id": 0, "start": 20, "length": 15}]
    assert sum(ordered) < sum(counts) / 4


def test_similar_texts_share_a_component(docs):
    got = {(r.doc_id, r.component_id) for r in shingle_join.link_similar(docs).collect()}
    assert {(30, 3), (31, 3), (3, 3), (32, 32), (33, 33), (34, 34), (35, 35), (None, None)} <= got
    kept = [r.doc_id for r in shingle_join.one_of_each(docs).collect()]
    assert 30 not in kept and 31 not in kept and kept.count(4) == 1 and {32, 33, 34, 35, None} <= set(kept)


def test_benchmark_text_is_found_wherever_it_stands(spark, docs):
    passage = " ".join(prose(7).split()[40:55])
    items = spark.createDataFrame([(1, passage.upper()), (2, "one, two"), (3, None), (1, passage.upper())], "item_id long, text string")
    found = {r.doc_id: r for r in contamination.find_matches(docs, items).where("size(matches) > 0").collect()}
    assert set(found) == {7, 34}
    assert {(m.item_id, m.start, m.length) for m in found[7].matches} == {(1, 40, 15)}
    clean = contamination.remove_contaminated(docs, items)
    assert clean.columns == docs.columns and clean.count() == docs.count() - 2


def test_raking_reaches_all_wanted_shares(spark):
    cells = spark.createDataFrame([(s, lang, t, 100 * (1 + s) * (1 + t)) for s in range(3) for lang in range(2) for t in range(2)], "source int, lang int, topic int, tokens long")
    raked = mixing.rake(cells, rounds=30, temper=0.5).toPandas()
    raked["mass"] = raked.tokens * raked.weight
    for m in mixing.MARGINS:
        share = raked.groupby(m).mass.sum() / raked.mass.sum()
        want = raked.groupby(m).tokens.sum() ** 0.5
        assert np.allclose(share, want / want.sum(), atol=1e-6)


def test_stated_shares_are_reached(spark):
    cells = spark.createDataFrame([(s, lang, 0, 100 * (1 + i)) for i, s in enumerate("abc") for lang in ("en", None)], "source string, lang string, topic int, tokens long")
    raked = mixing.rake(cells, shares={"source": {"a": 0.2}, "lang": {None: 0.7}}).toPandas()
    mass = raked.tokens * raked.weight / (raked.tokens * raked.weight).sum()
    assert np.isclose(mass[raked.source == "a"].sum(), 0.2) and np.isclose(mass[raked.lang.isna()].sum(), 0.7)
    with pytest.raises(ValueError):
        mixing.rake(cells, shares={"source": {"a": 0.8, "b": 0.3}})


def test_mix_keeps_columns_and_rows(docs):
    made = mixing.mix(docs)
    assert made.count() == docs.count() and made.columns[:5] == docs.columns
    assert made.where("kept and text is null").isEmpty()


def test_a_rare_source_is_repeated_and_thins_out_nothing(spark):
    rows = [(i, prose(i), "en", "a") for i in range(400)]
    kinds = "doc_id long, text string, lang string, source string"
    made = mixing.mix(spark.createDataFrame([*rows, (1000, prose(1000), "xx", "b")], kinds)).toPandas()
    assert made.weight[made.source == "b"].item() > 2 <= made.copies[made.source == "b"].item()
    assert made.kept[made.source == "a"].mean() > 0.8
    assert np.isclose((made.weight * made.tokens).sum(), made.tokens.sum())
    half = mixing.mix(spark.createDataFrame(rows, kinds), tokens=24_000).toPandas()
    assert np.isclose((half.weight * half.tokens).sum(), 24_000) and 0.4 < half.kept.mean() < 0.6


def test_a_new_shard_only_takes_documents(spark):
    keys = spark.range(5000).select(*(sharding.shard_of(F.col("id"), sharding.even_shards(n)).alias(f"s{n}") for n in (40, 41))).toPandas()
    assert ((keys.s40 == keys.s41) | (keys.s41 == 40)).all() and 60 < (keys.s41 == 40).sum() < 200 and keys.s40.nunique() == 40


def test_slots_have_no_gaps(docs):
    placed = sharding.place(docs, sharding.even_shards(3, 1, 1)).toPandas()
    assert all(sorted(g) == list(range(len(g))) for _, g in placed.groupby("shard").slot) and len(placed) == docs.count()


def test_statistics_of_repeats(spark):
    rows = spark.createDataFrame([(1, "a b c x a b c\n\na b\na b"), (2, None), (3, "#1 a")], "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in quality.with_statistics(rows).collect()}
    assert got == {1: (11, 11, 0, 1, 6), 2: (0, 0, 0, 0, 0), 3: (2, 3, 1, 0, 0)}


def test_outliers_are_rejected_and_ordinary_texts_kept(spark):
    odd = prose(900).replace(" ", "%%% ")
    rows = spark.createDataFrame([(i, prose(i), "en", "a") for i in range(80)] + [(100, odd, "en", "a"), (101, None, None, None)], "doc_id long, text string, lang string, source string")
    got = {r.doc_id: r.kept for r in quality.flag_outliers(rows).collect()}
    assert all(got[i] for i in range(80)) and not got[100] and not got[101]


def test_cutoff_rejects_one_ordinary_vector_in_a_hundred():
    draws = np.random.default_rng(1).normal(size=(200_000, len(quality.FEATURES)))
    assert 0.009 < ((draws ** 2).sum(1) > quality.CUTOFF).mean() < 0.011


def test_pseudonyms_keep_format_and_links(spark):
    rows = spark.createDataFrame([(1, "4337 1665 9846 4399 on 2024-02-29"), (2, "x 4337166598464399 and 29/02/2024, 4337166598464398"), (3, None), (4, "")], "doc_id long, text string")
    got = {r.doc_id: r for r in pseudonyms.pseudonymise(rows, "key").collect()}
    card, day = got[1].text.split(" on ")
    assert card.replace(" ", "") in got[2].text and "4337166598464398" in got[2].text and got[1].n_replaced == 2
    assert dt.date.fromisoformat(day).strftime("%d/%m/%Y") in got[2].text and day != "2024-02-29"
    assert (got[3].text, got[4].text) == (None, "")
    pairs = spark.range(251 * 4).select(pseudonyms.permute_pair(F.floor(F.col("id") / 4), F.col("id") % 4, 251, 4, F.lit("k")).alias("p"))
    assert pairs.distinct().count() == 251 * 4


def test_month_first_dates_and_national_phones_are_replaced(spark):
    # All numbers and dates are made up for this test.
    phones = ["555-123-4567", "0812-3456-7890", "021 555 1234", "(021) 555-1234", "1-555-123-4567"]
    plain = ["13/13/2024", "01-02-2024", "3.14159", "1000 2000 3000", "4337 1665 9846 4398"]
    texts = ["12/25/2024", "2024-12-25", "call 555-123-4567 555-123-4568.", *phones, *plain]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.text for r in pseudonyms.pseudonymise(rows, "key").orderBy("doc_id").collect()]
    assert dt.datetime.strptime(got[0], "%m/%d/%Y").date() == dt.date.fromisoformat(got[1]) != dt.date(2024, 12, 25)
    assert "555-123-456" not in got[2]
    for old, new in zip(phones, got[3:8], strict=True):
        assert new != old and [c.isdigit() for c in new] == [c.isdigit() for c in old]
    assert got[8:] == plain


def test_revisits_take_the_latest_earlier_response(spark):
    def at(hours):
        return dt.datetime(2026, 1, 1) + dt.timedelta(hours=hours)
    rows = [(1, "http://A.example/x/", at(0), 200, {"etag": "1", "content-length": "9"}), (2, "https://a.example/x#top", at(30), 304, {"etag": "W/1", "content-length": "0", "date": "d"}),
            (3, "http://a.example/x", at(40), 200, {"etag": "2"}), (4, "http://a.example/x", at(41), 304, {"etag": "1"}), (5, "http://b.example", at(1), 304, None), (6, None, at(1), 304, {}),
            (7, "http://a.example/x", at(42), 304, {})]
    got = {r.record_id: (r.refers_to, r.outcome) for r in revisits.resolve_revisits(spark.createDataFrame(rows, "record_id long, url string, fetched_at timestamp, status int, headers map<string,string>")).collect()}
    assert got == {2: (1, "resolved"), 4: (None, "changed"), 5: (None, "missing"), 6: (None, "missing"), 7: (None, "unchecked")}


def test_wrappers_fold_and_align():
    assert wrappers.fold(["a", "b", "c", "b", "c", "d", "d"]) == ["a", "b+", "c+", "d+"]
    assert wrappers.align(["a", "b+", "d"], ["a", "c", "d+"]) == ["a", "b*", "c?", "d+"]


def test_main_text_without_the_frame(spark):
    page = ("<html><head><title>t</title></head><body><nav><a>Home</a></nav><header>Top</header><article><h1>Title &amp; more</h1><p>One <b>two</b><p>three"
            "<div class='ad'>Buy</div><section id='comments'><p>Nice</p></section></article><aside>Side</aside><footer>End</footer>")
    rows = spark.createDataFrame([(1, "http://a.example/1", page), (2, "http://a.example/2", None), (3, None, "<div>plain</div>")], "page_id long, url string, html string")
    got = {r.page_id: r.main_text for r in wrappers.extract_text(rows).collect()}
    assert got == {1: "Title & more\nOne two\nthree", 2: "", 3: "plain"}


@pytest.mark.parametrize("around", ["style='overflow:hidden'", "aria-hidden=false", "class='no-sidebar'", "class='page content-with-sidebar'", "data-role='menu'"])
def test_attributes_that_hide_nothing(around):
    found = wrappers.slots(f"<head><meta charset=utf-8><title>t</title><body><div {around}><article><p>Text</article></div><div class='site-footer'>End</div><p hidden>No")
    assert [(t, wrappers.is_frame(s)) for s, t in found] == [("Text", False), ("End", True), ("No", True)]


def test_equal_pages_keep_their_text_and_changing_menus_go(spark):
    """On hosts without an article, the inferred expression tells text from menus."""
    equal = [(k, f"http://same.org/{k}", "<div>One text</div><p>that all pages share") for k in range(3)]
    menu = "<div class=links><span><a href=/{0}>Go {0}</a></span> <a href=/x>Or {0}</a></div><ul><li><a href=/1>To {0}</a><li><a href=/2>Far {0}</a></ul>"
    varied = [(10 + k, f"http://menu.org/{k}", menu.format(k) + f"<p data-x=it's>Hello, this is page {k}, see <a href=/y>that</a><p><a href=/z>Source {k}</a>") for k in range(3)]
    rows = spark.createDataFrame(equal + varied, "page_id long, url string, html string")
    got = {r.page_id: r.main_text for r in wrappers.extract_text(rows).collect()}
    assert got == {**{k: "One text\nthat all pages share" for k in range(3)}, **{10 + k: f"Hello, this is page {k}, see that\nSource {k}" for k in range(3)}}


def test_the_expression_chooses_the_text():
    found = wrappers.slots("<div><p>Text</p></div><div><a href=/>Link</a></div>")
    assert [s for s, _ in found] == ["div.p", "div.link"]
    assert wrappers.chosen_text(found, *wrappers.content_slots("div.p\ndiv.link?"), set()) == "Text\nLink"
    assert wrappers.chosen_text(found, *wrappers.content_slots("div.p\ndiv.link*"), set()) == "Text"


def test_unlabelled_text_teaches_toxic_words():
    plain = [linear.word_buckets(pa.array([prose(i, 40)]))[0] for i in range(300)]
    bad = linear.word_buckets(pa.array(["badword"]))[0]
    toxic = [np.union1d(p, bad) for p in plain[:60]]
    texts = toxic + plain[60:]
    weights = toxicity.train(linear.Sample(texts), np.arange(len(texts)) < len(toxic), (np.arange(len(texts)) < 20) | (np.arange(len(texts)) >= len(toxic)), 0.1)
    scores = linear.Sample([np.union1d(linear.word_buckets(pa.array([prose(999, 40)]))[0], bad), linear.word_buckets(pa.array([prose(998, 40)]))[0]]).scores(weights)
    assert scores[0] > scores[1] + 1


def test_rules_that_agree_are_trusted():
    patterns = np.array([[1, 1, 1], [0, 0, 1], [0, 0, np.nan], [np.nan] * 3])
    accuracy, chance = weak_labels.rule_accuracies(patterns, np.array([900, 60, 40, 5]))
    assert chance[0] > 0.9 > 0.5 > chance[1] and chance[2] < 0.5 and accuracy.shape == (2, 3)


def test_one_fault_outweighs_rules_that_see_none():
    patterns = np.array([[1, 1, 1, 1], [0, 1, 1, 1], [1, 0, 0, 1], [1, 1, 1, 0], [0, 1, 1, np.nan], [1, 1, np.nan, 0]])
    _, chance = weak_labels.rule_accuracies(patterns, np.array([5000, 150, 200, 130, 170, 40]))
    assert chance[0] > 0.9 and (chance[1:] < 0.5).all()


def test_empty_tables_stay_empty(spark):
    none = spark.createDataFrame([], DOCS)
    for made in (shingle_join.link_similar(none), shingle_join.one_of_each(none), mixing.mix(none), quality.flag_outliers(none), weak_labels.with_quality(none),
                 sharding.place(none, sharding.even_shards(4)), pseudonyms.pseudonymise(none, "k"), wrappers.extract_text(none.selectExpr("text url", "text html"))):
        assert made.isEmpty()


@pytest.mark.parametrize("count", [39, 40, 41, 49, 50])
def test_one_more_shard_takes_rows_only_into_itself(spark, count):
    key = F.col("id")
    before, after = (sharding.shard_of(key, sharding.even_shards(n)) for n in (count, count + 1))
    moved = spark.range(20_000).select(before.alias("before"), after.alias("after")).where("before <> after")
    assert {r.after for r in moved.select("after").distinct().collect()} == {count}


def test_more_forms_are_replaced_in_kind(spark):
    # Made-up numbers and dates; the account number is the common documentation example.
    values = ["123-45-6789", "GB82 WEST 1234 5698 7654 32", "081234567890", "5/3/2024", "1984/05/03", "05.03.2024", "12/25/2024"]
    docs = spark.createDataFrame([(i, f"see {v}, please") for i, v in enumerate(values)] + [(90, "x" * 1_000_000), (91, "GB83 WEST 1234 5698 7654 32")], "doc_id long, text string")
    got = {r.doc_id: r for r in pseudonyms.pseudonymise(docs, "secret").collect()}
    forms = [r"\d{3}-\d{2}-\d{4}", r"GB\d{2} [A-Z]{4} \d{4} \d{4} \d{4} \d{2}", r"\d{12}", r"\d{1,2}/\d{1,2}/\d{4}", r"\d{4}/\d\d/\d\d", r"\d\d\.\d\d\.\d{4}", r"\d\d/\d\d/\d{4}"]
    for i, form in enumerate(forms):
        assert re.fullmatch(f"see {form}, please", got[i].text) and values[i] not in got[i].text, got[i].text
    signs = got[1].text[4:-8].replace(" ", "")
    assert int("".join(str(int(c, 36)) for c in signs[4:] + signs[:4])) % 97 == 1
    assert got[90].n_replaced == got[91].n_replaced == 0


def test_columns_named_like_results_are_replaced(docs):
    clash = docs.withColumn("Shard", F.lit("x")).withColumn("tokens", F.lit("y"))
    placed = sharding.place(clash, sharding.even_shards(3))
    assert placed.columns == [*docs.columns, "tokens", "shard", "slot"] and placed.where("tokens = 'y'").count() == docs.count()
    assert mixing.mix(clash).columns[:6] == [*docs.columns, "Shard"]


def test_toxicity_learns_from_odd_tables(spark):
    rows = [(i, f"{prose(i, 40)} {'rotten' if i % 4 == 0 else 'gentle'}{'abc'[i % 3]}", None) for i in range(200)] + [(900, None, "x"), (901, "", "x"), (902, prose(9, 50_000), "x"), (4, prose(4), "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(100)] + [(None, 1), (900, None)], "doc_id long, toxic int")
    scored = toxicity.with_score(docs, toxicity.learn(docs, labels)).collect()
    assert len(scored) == len(rows) and all(0 <= r.score <= 1 for r in scored)
    late = {r.doc_id: r.score for r in scored if r.doc_id >= 100}
    assert np.mean([late[i] for i in range(100, 200, 4)]) > 2 * np.mean([late[i] for i in range(101, 200, 4)])
    assert toxicity.learn(docs, labels.limit(0)) is None and toxicity.learn(docs.limit(0), labels) is None
