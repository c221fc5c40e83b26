"""The training-data operators on small made-up rows, against brute force."""

import hashlib
import os
import random
import re
import time
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from tallyflow.llm import (likelihood, near_duplicates, packing, page_text, phrase_index, quality,
                           repeats, sharding, toxicity, url_filter)

# Made-up texts for these tests: nulls, empty and blank texts, ties, repeats and long ones.
rng = random.Random(3)
WORDS = ["".join(rng.choices("abcdeorstué", k=rng.randint(1, 7))) for _ in range(300)]
BASE = [" ".join(rng.choices(WORDS, k=80)) for _ in range(6)]
TEXTS = [None, "", " \n\t ", "One", BASE[0], BASE[0], BASE[0].upper(), BASE[1],
         BASE[1].replace(BASE[1].split()[40], "other", 1), BASE[2] + "\n" + BASE[0],
         BASE[3] * 2, "é" * 300, BASE[4], BASE[5], " ".join(rng.choices(WORDS, k=9000)), "x" * 5000]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, id int"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, None, "s", None, "k", 1) for i, t in enumerate(TEXTS)],
                                 SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_repeats_match_brute_force(docs, nothing):
    got, seen = by_id(repeats.remove_repeats(docs)), set()
    for i, text in enumerate(TEXTS):
        body = (text or "").encode()
        gone = set()
        for at in range(len(body) - 99):
            if body[at:at + 100] in seen:
                gone.update(range(at, at + 100))
            seen.add(body[at:at + 100])
        assert got[i]["n_removed"] == len(gone)
        assert bytes(got[i]["kept"]) == bytes(b for k, b in enumerate(body) if k not in gone)
    assert repeats.remove_repeats(nothing).count() == 0


def test_near_duplicates_match_brute_force(docs, nothing):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    sets, root = [shingles(t) for t in TEXTS], list(range(len(TEXTS)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    got = by_id(near_duplicates.near_duplicates(docs))
    assert [(got[i]["n_shingles"], got[i]["component_id"]) for i in range(len(TEXTS))] == [
        (len(s), r) for s, r in zip(sets, root)]
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_phrases_are_found_in_any_document(spark, docs, nothing):
    items = spark.createDataFrame([(1, " ".join(BASE[0].split()[5:20])), (2, None), (3, "ONE"),
                                   (10, BASE[4])], "item_id long, text string")
    got = by_id(phrase_index.find_contamination(docs, items))
    # Text 6 is in capitals, and only A-Z are lower-cased: its accented words differ.
    assert {i for i, r in got.items() if r["contaminated"]} == {3, 4, 5, 9, 12}
    assert got[4]["n_hit"] == 15 and got[3]["n_hit"] == 1
    assert got[12]["items_sha256"] == hashlib.sha256(b"10").hexdigest()
    assert phrase_index.find_contamination(nothing, items).count() == 0
    assert not any(r["contaminated"] for r in
                   phrase_index.find_contamination(docs, items.limit(0)).collect())


def test_words_near_each_other_match_a_plain_search(spark):
    # Made-up texts over few words; "rare" is the rarest word of the phrase everywhere.
    texts = [" ".join(rng.choices(["rare", *["salt"] * 3, *["oil"] * 3, *["egg"] * 14], k=60))
             for _ in range(30)] + [None, "", "rare", "salt oil rare", "oil salt"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    phrase = [b"salt", b"rare", b"oil"]
    for slack in (1, 2, 5):
        want = set()
        for i, text in enumerate(texts):
            words = (text or "").split()
            for at in (n for n, w in enumerate(words) if w == "rare"):
                if {"salt", "oil"} <= set(words[max(0, at - slack):at + slack + 1]):
                    want.add((i, at))
        found = phrase_index.search_index(phrase_index.build_index(docs, phrase), [(1, phrase)],
                                          slack=slack).collect()
        got = {(r["doc_id"], at) for r in found for at in range(r["first"], r["last"] + 1)}
        assert got == want and want


def test_packed_pieces_fill_sequences_without_gaps(docs, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    rows = packing.pack_documents(docs, path).collect()
    assert {r["doc_id"] for r in rows} == set(range(len(TEXTS)))
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= 4096
    assert packing.pack_documents(nothing, path).count() == 0


def test_quality_without_labels_keeps_what_passes_the_limits(docs, nothing):
    got = by_id(quality.judge_quality(docs, None))
    assert [i for i, r in got.items() if r["kept"]] == [4, 5, 6, 7, 8, 9, 12, 13, 14]
    assert quality.judge_quality(nothing, None).count() == 0


def test_likelihood_counts_every_word_and_end(docs, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], likelihood.VOCABULARY_FILE)
    got = by_id(likelihood.score_documents(docs, path))
    assert [got[i]["n_tokens"] for i in range(len(TEXTS))] == [
        len((t or "").split()) + 1 for t in TEXTS]
    assert all(r["score"] < 0 for r in got.values())
    assert likelihood.score_documents(nothing, path).count() == 0


def test_shards_have_near_equal_bytes(spark, nothing):
    docs = spark.range(3000).selectExpr("id as doc_id", "repeat('a', int(id % 50)) as text",
                                        "'en' as lang", "id % 3 as source")
    rows = sharding.shard_documents(docs, 5, ["source", "lang", "doc_id"]).collect()
    size = Counter()
    for r in rows:
        size[r["shard"]] += r["size"]
    assert len(size) == 5 and max(size.values()) < 1.02 * min(size.values())
    assert sharding.shard_documents(nothing, 5, ["lang", "doc_id"]).count() == 0


def test_disguised_words_are_restored():
    # Made-up sample words that teach the character model.
    model = toxicity.CharacterModel(dict.fromkeys(["idiot", "the", "this", "hello", "other"], 20))
    assert [toxicity.plain_word(w, model) for w in ["1d10t", "i.d.i.o.t", "idiooot", "Hello!"]] == [
        "idiot", "idiot", "idiot", "hello"]
    assert [toxicity.plain_word(w, model) for w in ["2idiot", "idio6t", "a²b", "6.a"]] == [
        "2idiot", "idio6t", "a²b", "6a"]
    assert toxicity.join_spaced(b"an i d i o t".split())[-1] == b"idiot"


def test_the_likeliest_word_is_found_among_all_that_signs_can_mean():
    # Made-up words; each sign below can stand for two letters.
    model = toxicity.CharacterModel(dict.fromkeys(["illtilt", "little", "tilt", "lilt"], 20))

    def chance(word):
        padded = f"^^{word}$"
        return sum(model.chance(padded[i:i + 2], padded[i + 2]) for i in range(len(word) + 1))

    for signs in ["1|17||1", "|1|1|1|1|1", "1+1+"]:
        meant = ["".join(w) for w in product(*(toxicity.LOOKALIKES[c] for c in signs))]
        best = max(map(chance, meant))
        found = model.restore(signs)
        assert len(found) < len(signs) or chance(found) == pytest.approx(best)


def test_toxicity_scores_do_not_depend_on_partitioning(spark):
    # Made-up documents: half of them hold an insult, some of those in disguise.
    rows = [(i, " ".join(rng.choices(WORDS[:60], k=12) +
                         [rng.choice(["idiot", "1d10t"])] * (i % 2)), i % 2) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = []
    for n in (1, 7):
        parts = docs.repartition(n)
        model = toxicity.fit_toxicity_model(parts, docs.select("doc_id", "toxic"))
        scores.append(sorted(toxicity.score_toxicity(parts, model).collect()))
    assert scores[0] == scores[1]
    assert len({r["predicted"] for r in scores[0]}) == 2


def test_insults_in_spaced_letters_are_found(spark):
    # Made-up documents: the toxic ones hold an insult.
    plain = "you are a good friend and this is the house of an other man".split()
    insults = ["idiot", "moron", "ass"]
    rows = [(i, " ".join(rng.sample(plain, 9) + [insults[i // 2 % 3]] * (i % 2)), i % 2)
            for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity_model(docs, docs.select("doc_id", "toxic"))
    for text, found in {"you are a m o r o n": ["a", "moron"], "y o u i d i o t": ["you", "idiot"],
                        "you a $ s": ["ass"], "m 0 r o n i d i o o o t": ["moron", "idiot"],
                        "a g o o d m a n": ["a", "good", "man"]}.items():
        words = text.split()
        assert toxicity.join_spaced(text.encode().split(), model.characters)[len(words):] == [
            w.encode() for w in found]
        assert (model.features(text.encode())[0] > 0) == (not {*found}.isdisjoint(insults))


def test_page_text_leaves_furniture_out():
    page = ("<html><nav>menu</nav><article><h1>A &amp; B</h1><p><b>one\n two<br>three<p>four</p>"
            "<div class='comments'>me too</div><script>'</p>'</script></article><footer>f</footer>")
    assert page_text.main_text(page) == "A & B\n\none two three\n\nfour"
    assert page_text.main_text("") == ""


@pytest.mark.parametrize("page", [
    "<article class='post category-social'><p>one</p></article><p>left</p>",
    "<main class='with-sidebar'><p>one</p></main><p>left</p>",
    "<article class='social'><p>one</p></article><p>left</p>",
    "<div id=widget><article><p>one</p></article></div><p>left</p>",
    "<form><main><p>one</p></main></form><p>left</p>",
    "<p class='ad-hoc'>one</p><p class='wide ad'>two</p>"])
def test_names_do_not_remove_main_content(page):
    assert page_text.main_text(page) == "one"


@pytest.mark.parametrize("page, text", [
    ("<p class=ad>buy<p>real one<p>real two", "real one|real two"),
    ("<ul><li class=share>post it<li>salt<li>oil</ul>", "salt|oil"),
    ("<table><tr><td class=ad>buy<td>one<tr><td><p>two</table>three", "one|two|three"),
    ("<table><tr><td class=ad>buy</div></p>now</td></table>one", "one"),
    ("<article><p>one</article><div class=comments><article>me too</article></div>", "one"),
    ("<main><article class=post>one</article><ol class=comment-list><li><article>me too</article>"
     "</ol></main>", "one"),
    ("<article>one<section class=comments-area><article>me</article></section></article>", "one"),
    ("<article class='post comments'>one</article>", "one"),
    ("<main><article>one</article><div class=social><article>two</article></div></main>", "one|two"),
    ("<p>one <script>'</p>'</script> two<!-- > --> three</p>", "one two three"),
    ("<p title=it's>one</p><p title='a > b'>two</p><a href=\"x>three", "one|two|three"),
    ("one <!-- <b> two", "one"), ("one</p", "one"), ("<!-->one", "one"), ("1 < 2 > 1", "1 < 2 > 1")])
def test_pages_are_read_as_browsers_do(page, text):
    assert page_text.main_text(page) == text.replace("|", "\n\n")


@pytest.mark.parametrize("part", [
    "<a", "<a b=", "<a b='", "<!--", "</script", "<b>", "<i><td>", "</i>", "<div><article>",
    "<script>", "<p class=x>", "<table>", "</"])
def test_broken_pages_take_linear_time(part):
    for page in (part * 20_000, part * 20_000 + "</i>" * 20_000 + ">"):
        start = time.process_time()
        page_text.surroundings(page)
        page_text.main_text(page, {0})
        assert time.process_time() - start < 5


def test_plain_paragraphs_that_articles_share_stay(spark):
    # Made-up pages: twelve articles share a sentence, and a sentence with a link.
    stories = [" ".join(rng.choices(WORDS, k=40)) for _ in range(12)]
    rows = spark.createDataFrame(
        [(i, f"http://a.net/{i}", f"<article><p>{s}</p><p>Salt to taste.</p>"
          "<p>See <a href='/'>all</a></p></article>") for i, s in enumerate(stories)],
        "page_id long, url string, html string")
    assert {r["text"] for r in page_text.extract_text(rows).collect()} == {
        f"{s}\n\nSalt to taste." for s in stories}


def test_elements_that_a_site_repeats_inside_its_articles_go(spark):
    # Made-up pages: twelve articles, then twelve copies and twelve versions of one more.
    box = "<div class='x1'>Read our <b>terms</b></div>"
    stories = [" ".join(rng.choices(WORDS, k=40)) for _ in range(13)]
    parts = [" ".join(rng.choices(WORDS, k=40)) for _ in range(8)]
    bodies = [f"<p>{s}</p>{box}<p>see <a href='/'>home</a> {i}</p><ul><li>salt<li>{i}</ul>"
              for i, s in enumerate(stories[:12])]
    bodies += [f"<p>{stories[12]}</p><p>copied</p>"] * 12
    bodies += ["".join(f"<p>{p}</p>" for p in parts) + f"<p>version {i}</p>" for i in range(12)]
    rows = spark.createDataFrame(
        [(i, f"http://a.net/{i}", f"<body><article>{b}</article></body>")
         for i, b in enumerate(bodies)], "page_id long, url string, html string")
    texts = [r["text"] for r in page_text.extract_text(rows).orderBy("page_id").collect()]
    assert texts[:12] == [f"{' '.join(s.split())}\n\nsee home {i}\n\nsalt\n\n{i}"
                          for i, s in enumerate(stories[:12])]
    assert texts[12:24] == [f"{stories[12]}\n\ncopied"] * 12
    assert texts[24:] == ["\n\n".join([*parts, f"version {i}"]) for i in range(12)]


def test_url_rules_and_model(spark):
    urls = [None, "no address", "http://A.net", "http://a.net/x", "https://b.example.net/en/1?q",
            "http://example.com/de/", "http://w.org/fr/2#x", "http://w.org/en/2"]
    rows = url_filter.filter_urls(spark.createDataFrame(
        list(enumerate(urls)), "page_id int, url string")).orderBy("page_id").collect()
    assert [r["rule"] for r in rows] == [None, None, None, "net/", "example.net/en/",
                                         "example.com/de/", "org/fr/", None]
    assert rows[2]["host"] == "a.net" and rows[7]["path"] == "/en/2"
    assert {r["verdict"] for r in rows} <= {"allow", "block"}


def test_urls_are_coded_once_and_scored_by_their_trigrams(spark):
    # Made-up addresses: null, empty, without a host, repeated, with letters outside a-z.
    urls = [None, "", "x", "s://", "http://a.net/x1", "http://a.net/x1", "http://b.example.net/en/\u00dc_9",
            "http://w.org/fr/2", "http://w.org/en/2", "http://W.org/en/2"]
    rows = spark.createDataFrame([(u,) for u in urls], "url string").coalesce(1)
    codes = rows.select("url", url_filter.symbol_codes(
        url_filter.url_host(F.col("url")), url_filter.url_path(F.col("url"))).alias("codes"))
    grams = codes.select("url", url_filter.trigram_codes(F.col("codes")).alias("grams"),
                         F.col("url").contains("example").alias("accepted"))

    def coded(url):
        text = "//" + url.partition("://")[2].lower() if url else "//"
        signs = ["0" if c.isdigit() else c if c in url_filter.SYMBOLS else "-" for c in text]
        n = [url_filter.SYMBOLS.index(c) for c in signs]
        return [(a * 30 + b) * 30 + c for a, b, c in zip(n, n[1:], n[2:])] or None
    assert [r["grams"] for r in grams.collect()] == [coded(u) for u in urls]

    table = url_filter.log_ratio_table(grams.where("url IS NULL OR url LIKE '%.net/%'"))
    ratios = {r["gram"]: r["ratio"] for r in table.collect()}
    assert len(ratios) == url_filter.BASE ** 3
    got = url_filter.filter_urls(rows, (("a.net/", "block"), ("example.net/", "allow")))
    for r in got.collect():
        own = coded(r["url"]) or []
        assert r["score"] == pytest.approx(sum(ratios[g] for g in own) / max(1, len(own)))
    for plan in (table, got):
        assert plan._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace(regexp_replace(") == 1


def test_ids_equal_the_tokenizers_own_on_odd_characters():
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    plain, ours, odd = Tokenizer.from_file(path), packing.WordEncoder(path), random.Random(14)
    # Made-up strings: letters whose lower case is longer, marks, signs and white space.
    signs = ["\u0130", "I\u0307", "\u00df", "A", "b", "\u00e9", ".", ",", "!", "'s", " ", "\n", "7", "\u4e2d", "-"]
    for text in ["\u0130.", "ab\u0130, x"] + ["".join(odd.choices(signs, k=12)) for _ in range(2000)]:
        assert ours.encode(text.encode()) == b"".join(
            i.to_bytes(4, "little") for i in plain.encode(text, add_special_tokens=False).ids), repr(text)


def test_marks_after_words_are_encoded_once(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    ours, asked = packing.WordEncoder(path), []
    full = ours._full
    monkeypatch.setattr(ours, "_full", lambda word: asked.append(word) or full(word))
    assert ours.encode(b"one. two. three. four, five,").count(full(b".")) == 3
    assert sorted(asked) == [b",", b"."]
