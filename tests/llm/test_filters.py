"""Quality rules, repeated passages, languages, URLs, page text and toxicity."""

import os
import random
import time

from pyspark.sql import functions as F

from placelink.llm import html_text, language, line_dedup, quality, queries, toxicity, url_filter

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def _sentence(rng, n=12):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(n))


def _counts(text):
    words = [w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in text or "").split(" ") if w]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen, lines = set(), 0
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    for line in (text or "").split("\n"):
        if line.strip(" \t\x0b\x0c\r"):
            lines += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), lines, len(repeated))


def test_quality_counts_and_verdicts(spark):
    rng = random.Random(1)
    plain = [_sentence(rng, 80 + i % 9) for i in range(300)]
    odd = [None, "", " \n\n", "a\na\n a\n", "x y z x y z " * 40, "é# 寿|司\x0b<b> ", "w " * 3,
           " ".join("#" * 6 + w for w in plain[0].split())]
    docs = spark.createDataFrame([(i, t, None if i % 7 == 0 else "en", "s", i) for i, t in enumerate(plain + odd)],
                                 "doc_id long, text string, lang string, source string, n_words int")
    rows = {r["doc_id"]: r for r in quality.judged(docs).collect()}
    assert len(rows) == len(plain + odd)
    for i, text in enumerate(plain + odd):
        r = rows[i]
        got = (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"])
        assert got == _counts(text), repr(text)
        assert r["base_failed"] == (got[0] < 50 or 2 * got[4] > got[0])
        assert not (r["base_failed"] and r["kept"])
    assert sum(rows[i]["kept"] for i in range(300)) >= 290
    assert not rows[300 + len(odd) - 1]["kept"]  # symbols before every word


def test_later_copies_of_a_passage_are_removed(spark):
    rng = random.Random(2)
    own = [[_sentence(rng) + ".\n" for _ in range(6)] for _ in range(4)]
    passage = "".join(_sentence(rng) + ", " for _ in range(8))
    texts = {1: own[0][0] + passage + own[0][1], 2: "".join(own[1]), 3: own[2][0] + passage + own[2][1],
             4: passage, 5: None, 6: "", 7: "".join(own[1]), 8: "\n", 9: own[3][0] + own[0][0]}
    docs = spark.createDataFrame([(i, t, "kept") for i, t in texts.items()], "doc_id long, text string, _doc string")
    out = line_dedup.drop_repeated_passages(docs)
    assert out.columns == docs.columns
    found = {r["doc_id"]: r["text"] for r in out.collect()}
    expected = texts | {3: own[2][0] + own[2][1], 4: "", 7: ""}
    assert found == expected
    assert line_dedup.drop_repeated_passages(docs.limit(0)).count() == 0


def _without_passages(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    return [r["text"] for r in line_dedup.drop_repeated_passages(docs).orderBy("doc_id").collect()]


def test_a_passage_is_found_though_an_earlier_document_has_its_longest_sentences(spark):
    rng = random.Random(5)
    passage = [_sentence(rng, 18 if i % 3 == 0 else 6) + ".\n" for i in range(12)]
    own = [_sentence(rng) + ".\n" for _ in range(8)]
    scattered = "".join(s + "".join(_sentence(rng, 5) + ".\n" for _ in range(3)) for s in passage[::3])
    texts = [scattered, own[5] + "".join(passage) + own[6], own[7] + "".join(passage)]
    assert _without_passages(spark, texts)[2] == own[7]


def test_every_copy_of_a_passage_in_a_later_document_is_removed(spark):
    rng = random.Random(6)
    passage = "".join(_sentence(rng) + ".\n" for _ in range(8))
    own = [_sentence(rng) + ".\n" for _ in range(4)]
    found = _without_passages(spark, [own[0] + passage, own[1] + passage + own[2] + passage + own[3]])
    assert found == [own[0] + passage, own[1] + own[2] + own[3]]


def test_fifty_words_without_punctuation_are_found_within_sentences(spark):
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("aeionrstdlm") for _ in range(rng.randint(3, 8)))
    words = lambda n: " ".join(word() for _ in range(n))
    passages = [words(50) for _ in range(200)]
    texts = [f"{words(30)} {p} {words(30)}" for p in passages * 2]
    found = _without_passages(spark, texts)
    assert found[:200] == texts[:200]
    assert sum(len(f.split()) <= len(t.split()) - 25 for f, t in zip(found[200:], texts[200:], strict=True)) >= 198


def test_passages_with_east_asian_stops_are_found(spark):
    """Made-up texts without blanks, cut by these stops alone."""
    rng = random.Random(8)
    text = lambda n: "".join("".join(chr(rng.randrange(0x4e00, 0x9000)) for _ in range(20)) + stop
                             for stop in (line_dedup.WIDE_STOPS * 2)[:n])
    passage, own = text(14), [text(3) for _ in range(3)]
    assert _without_passages(spark, [own[0] + passage, own[1] + passage + own[2]]) == [own[0] + passage, own[1] + own[2]]
    assert all(stop.encode().startswith(line_dedup.WIDE_BYTES) for stop in line_dedup.WIDE_STOPS)


def test_hashes_of_passages_are_sorted_by_plain_columns(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id int, text string")
    plan = line_dedup.drop_repeated_passages(docs)._jdf.queryExecution().executedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and not any("doc#" in line for line in windows)


def test_passages_equal_a_comparison_of_all_windows(spark):
    """Made-up texts of short sentences, each of which is one piece."""
    rng = random.Random(9)
    sentence = lambda: f"{rng.randrange(10 ** 6)} {rng.randrange(10 ** 4)}. "
    passages = [[sentence() for _ in range(n)] for n in (3, 5, 8, 14, 20, 40, 90)]
    texts = []
    for _ in range(150):
        parts = [rng.choice(passages) if rng.random() < 0.6 else [sentence() for _ in range(rng.randint(1, 9))]
                 for _ in range(rng.randint(0, 4))]
        cut = [part[rng.randint(0, 2):len(part) - rng.randint(0, 2)] for part in parts]
        texts.append([piece for part in cut for piece in part])
    seen, expected, size = set(), [], line_dedup.WINDOW
    for pieces in texts:
        windows = [tuple(pieces[i:i + size]) for i in range(len(pieces) - size + 1)]
        kept, at = [], 0
        while at < len(pieces):
            end = at
            while end < len(windows) and windows[end] in seen:
                end += 1
            run = pieces[at:end + size - 1] if end > at else []
            if len("".join(run)) >= line_dedup.MIN_CHARACTERS:
                at = end + size - 1
            else:
                kept += run or pieces[at:at + 1]
                at = end + size - 1 if run else at + 1
        seen.update(windows)
        expected.append("".join(kept))
    assert _without_passages(spark, ["".join(pieces) for pieces in texts]) == expected


def test_languages_of_held_out_documents(spark):
    rows = queries.predicted_languages(spark, FOLDER).where("held_out").join(
        spark.read.parquet(f"{FOLDER}/documents.parquet").select("doc_id", "lang"), "doc_id").where(
        "lang is not null and lang_pred != 'und'")
    right, n = rows.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 100 and right >= 0.97 * n


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame([("the cat and the dog", "en"), ("le chat et le chien", "fr"), (None, "en"),
                                  ("12 34", None), ("", "fr")], "text string, lang string")
    found = language.identify(docs, language.train(docs)).collect()
    assert [r["lang_pred"] for r in found] == ["en", "fr", "und", "und", "und"]
    assert all(0 <= r["score"] <= 1 for r in found)
    untrained = language.identify(docs, language.train(docs.limit(0)))
    assert {r["lang_pred"] for r in untrained.collect()} == {"und"}


def test_url_rules(spark):
    urls = ["https://Shop.EXAMPLE.com/de/x?q=/fr/", "http://a.example.net/en/1", "http://example.net/de/", None,
            "mailto:x", "https://b.org/fr/#a", "http://notexample.com/de/", "http://casino-bonus.net"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    rows = url_filter.judge_urls(pages, queries.URL_RULES, url_filter.train(), keep=["page_id"])
    rows = {r["page_id"]: r for r in rows.collect()}
    assert (rows[0]["host"], rows[0]["path"]) == ("shop.example.com", "/de/x")
    assert [rows[i]["rule"] for i in range(8)] == ["example.com/de/", "example.net/en/", "net/", None, None, "org/fr/",
                                                   None, None]
    assert [rows[i]["verdict"] for i in (0, 1, 2, 5)] == ["block", "allow", "block", "allow"]
    assert all(r["verdict"] in ("block", "allow") for r in rows.values())


def test_main_text_of_pages(spark):
    body = "".join(f"<p>Part {i} of the&nbsp;story, with <b>some</b>\n words &amp; more.</p>" for i in range(5))
    page = ("<html><head><title>T</title><script>var a = '<p>no</p>';</script></head><body><nav><a>Home</a></nav>"
            f"<div class='cookie-banner'>We use cookies</div><article>{body}</article>"
            "<footer>Imprint</footer></body></html>")
    pages = spark.createDataFrame([(1, page, "x"), (2, None, "x"), (3, "", "x"), (4, "<p", "x")],
                                  "page_id long, html string, text string")
    found = html_text.extract_text(pages, html_text.learn_weights(pages), keep=["page_id"])
    found = {r["page_id"]: r["text"] for r in found.collect()}
    assert found[1] == " ".join(f"Part {i} of the story, with some words & more." for i in range(5))
    assert found[2] == found[3] == ""


def _main_texts(spark, bodies):
    pages = spark.createDataFrame([(i, f"<html><body>{b}</body></html>") for i, b in enumerate(bodies)],
                                  "page_id int, html string")
    marked = spark.createDataFrame([(f"<body><div>Home</div><article><p>{_sentence(random.Random(i), 90)}</p></article>"
                                     "<div>Imprint</div></body>",) for i in range(20)], "html string")
    found = html_text.extract_text(pages, html_text.learn_weights(marked), keep=["page_id"])
    return [r["text"] for r in found.orderBy("page_id").collect()]


def test_a_marked_wrapper_keeps_the_article_inside(spark):
    story = _sentence(random.Random(8), 80)
    inner = f"<article><p>{story}</p></article><div class='sidebar'>More news</div>"
    comments = f"<div class='comments'><p>{_sentence(random.Random(9), 300)}</p></div>"
    bodies = [f"<div class='content-sidebar-wrap'>{inner}</div>", f"<form>{inner}</form>", inner + comments,
              f"<div class='has-sidebar'>{inner}</div>{comments}", f"<div class='has-sidebar'><p>{story}</p></div>"]
    assert _main_texts(spark, bodies) == [story] * 5


def test_the_story_wins_over_teasers_marked_as_articles(spark):
    story = _sentence(random.Random(10), 120)
    teasers = "".join(f"<article><p>{_sentence(random.Random(i), 8)}</p></article>" for i in range(3))
    bodies = [f"<div><p>{story}</p></div>{teasers}", f"{teasers}<div><p>{story}</p></div>", f"<div><p>{story}</p></div>",
              f"<article><p>{story}</p></article>{teasers}"]
    assert _main_texts(spark, bodies)[:3] == [story] * 3
    assert _main_texts(spark, bodies)[3].startswith(story)


def test_toxicity_of_unseen_texts(spark):
    """Made-up insults stand for toxic texts."""
    rng = random.Random(4)
    rows = []
    for i in range(600):
        words, toxic = _sentence(rng, 30).split(), i % 4 == 0
        if toxic:
            words[rng.randrange(30)] = rng.choice(["grumblewort", "snotgoblin"])
        rows.append((i, " ".join(words), int(toxic), "en"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, lang string")
    learned = docs.where("doc_id < 450")
    model = toxicity.train(learned, language.train(learned))
    scored = toxicity.score_toxicity(docs.where("doc_id >= 450"), model).collect()
    assert sum(r["predicted"] == r["toxic"] for r in scored) >= 0.95 * len(scored)
    odd = spark.createDataFrame([(None,), ("",), ("a " * 50_000,)], "text string")
    assert all(0 <= r["score"] <= 1 for r in toxicity.score_toxicity(odd, model).collect())


def test_whole_articles_are_kept(spark):
    """A made-up page with a list, a table and sections whose names look like page furniture."""
    words = lambda name, n=40: " ".join(f"{name}{i}" for i in range(n))
    page = (f"<html><body><nav>{words('menu')}</nav><article><h1>title</h1><p>{words('story')}</p>"
            f"<section class='related-work'><p>{words('study')}</p></section><div id='social-history'>{words('past', 3)}</div>"
            f"<div class='related-links'>{words('link')}</div><div class='ad'>{words('buy')}</div>"
            "<table><tr><td>one</td><td>two</td></tr></table><ul><li>last</li><li>items</li></ul></article>"
            f"<footer>{words('legal')}</footer></body></html>")
    weights = html_text.learn_weights(spark.createDataFrame([(page,)] * 3, "html string"))
    assert html_text.main_text(page, weights) == " ".join(
        ["title", words("story"), words("study"), words("past", 3), "one two last items"])
    # Broken pages take time in proportion to their length.
    for broken in ("<a " * 300_000, '<a "' * 100_000, "<b>" * 50_000 + "</i>" * 200_000, "<p><b>" * 50_000):
        start = time.monotonic()
        assert html_text.main_text(broken, weights) is not None and time.monotonic() - start < 20


# Sites made up for the test; none of them is in the training table.
UNWANTED_SITES = """
grandpoker-room.com/ bingo-casino.co/ livebetting-odds.net/en/1 amateurporn-clips.com/ adultchat-rooms.org/
viagra-generic.net/order anabolic-steroids.co/ pills4less.com/ ad-tracking.co/1.gif popunderads.com/ buy-backlinks.io/
spamblaster.net/ fast-paydayloan.net/ replicawatch-store.com/ keygens-and-cracks.org/ free-torrents.cc/
""".split()
ORDINARY_SITES = """
maple-syrup-farm.ca/ bristol-chess.org/en/2 gemeinde-lindau.de/termine ecole-saint-paul.fr/ museo-del-agua.es/
hillside-vets.com/ python-patterns.net/en/3 marathon-coach.com/ tidal-energy.org/reports lakehouse-rentals.com/
thursday-book-club.org/ norwich-cathedral.org/visit city-bus-routes.net/9 robotics-olympiad.org/ honeybee-keepers.net/
""".split()


def test_unknown_sites_are_judged_by_their_names(spark):
    pages = spark.createDataFrame([(f"https://{site}",) for site in UNWANTED_SITES + ORDINARY_SITES], "url string")
    verdict = {r["url"][8:]: r["verdict"] for r in url_filter.judge_urls(pages, [], url_filter.train()).collect()}
    assert sum(verdict[site] == "block" for site in UNWANTED_SITES) >= 0.85 * len(UNWANTED_SITES)
    assert sum(verdict[site] == "allow" for site in ORDINARY_SITES) >= 0.85 * len(ORDINARY_SITES)
