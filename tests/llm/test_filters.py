"""Language, URL, benchmark and quality filters and page extraction, on invented rows."""

from __future__ import annotations

import random
import re
import time
from collections import defaultdict

from breachlake.llm import decontaminate, html_text, language_id, line_quality, url_filter
from tests.llm.rows import as_rows, documents, texts


def test_contamination_matches_brute_force(spark):
    docs = documents(spark)
    long = texts()[9].split()
    items = [(1, " ".join(long[5:25])), (2, " ".join(long[30:33])), (3, None), (4, "!!"), (10, "Stone"), (10, " ".join(long[8:22]))]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = defaultdict(set)
    for item, text in items:
        own = words(text)
        for k in range(max(1, len(own) - 12) if own else 0):
            windows[tuple(own[k : k + 13])].add(item)
    want = []
    for row in docs.collect():
        own, hit, found = words(row.text), set(), set()
        for window, of in windows.items():
            for k in range(len(own) - len(window) + 1):
                if tuple(own[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= of
        want.append((row.doc_id, len(own), len(hit), len(found), bool(hit) and 20 * len(hit) >= len(own)))
    table = spark.createDataFrame(items, "item_id bigint, text string")
    assert as_rows(decontaminate.contamination(docs, table), "doc_id", "n_words", "n_hit", "n_items", "contaminated") == sorted(want, key=str)
    kept = decontaminate.without_contaminated(docs, table)
    assert kept.columns == docs.columns and kept.count() == sum(not w[4] for w in want)
    assert not decontaminate.contamination(docs, table.where("false")).where("n_hit > 0").count()


def test_quality_measures_match_brute_force(spark):
    docs = documents(spark)
    want = []
    for row in docs.collect():
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        places = defaultdict(list)
        for k in range(len(words) - 7):
            places[tuple(words[k : k + 8])].append(k)
        hit = {k + n for own in places.values() if len(own) > 1 for k in own for n in range(8)}
        want.append((row.doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit)))
    found = line_quality.judge_quality(docs)
    assert as_rows(found, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words") == sorted(want, key=str)
    assert line_quality.judge_quality(docs.where("false")).count() == 0


def test_frequent_lines_are_taken_out_per_host(spark):
    words = lambda i: " ".join(f"w{i}x{n}" for n in range(25))
    rows = [(i, f"Accept All Cookies {'please ' * 4}\n{words(i) if i % 2 else 'short rest of it'}", f"h{i // 40}") for i in range(60)]
    docs = spark.createDataFrame([(i, t + " " + " ".join(f"z{i}{n}" for n in range(2 if i % 2 else 0)) + ("\n" + " ".join(f"q{n}" for n in range(20)) if i % 2 == 0 else ""), h) for i, t, h in rows], "doc_id bigint, text string, source string")
    kept = {r.doc_id: r.kept for r in line_quality.judge_quality(docs, min_docs=15, max_share=0.3).collect()}
    assert all(kept[i] for i in range(1, 60, 2))  # they keep their own text
    assert not any(kept[i] for i in range(0, 40, 2))  # every line of theirs is the host's
    assert all(kept[i] for i in range(40, 60, 2))  # on a small host the same lines are rare enough


def test_url_rules(spark):
    urls = {
        "https://a.Example.org/es/x?q=1": "block", "http://example.org/en/12": "block", "http://example.org/en/2": "allow", "http://notexample.org/es/": "allow", "https://x.com/de/#a": "block",
        "http://x.com?u=http://y.com/de/": "allow", "no url": "allow", None: "allow", "": "allow", "ftp://com/fr/": "allow",
    }
    pages = spark.createDataFrame([(i, u, "r") for i, u in enumerate(urls)] + [(0, next(iter(urls)), "r")], "page_id bigint, url string, rule string")
    entries = spark.createDataFrame(url_filter.RULES, "host string, path string, verdict string")
    found = url_filter.judge_urls(pages, entries).collect()
    assert len(found) == len(urls) + 1 and all(r.verdict == list(urls.values())[r.page_id] for r in found)
    assert {r.rule for r in found if r.page_id == 2} == {"org/"}
    assert url_filter.judge_urls(pages, entries.where("false")).where("rule is null and verdict = 'allow'").count() == len(found)


def test_url_filter_lets_few_pass_and_loses_none(spark):
    listed = spark.range(2000).selectExpr("concat('h', id, '.net') as host", "'/' as path", "'block' as verdict")
    pages = spark.range(4000).selectExpr("id as page_id", "concat('http://h', id, '.net/') as url")
    assert url_filter.judge_urls(pages, listed).where("(verdict = 'block') = (page_id < 2000)").count() == 4000


def test_main_text():
    page = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><ul><li>Home<li>News</ul></nav>
      <div class="cookie-notice">We use cookies.</div><script>var t="</p>";</script><article><h1>A &amp; B</h1><p>First   <b>bold</b><br>text, with a clause.
      <p>Second one, longer; it ends here.<ul><li>One point.</li></ul><form>Mail <input></form><div id="comments"><p>Nice, really!</p></div></article>
      <aside>More</aside><footer>&copy; Site</footer></body>"""
    assert html_text.main_text(page) == "A & B\nFirst bold text, with a clause.\nSecond one, longer; it ends here.\nOne point."
    prose = "Here is running text, with commas, and it goes on; quite long. " * 5
    assert html_text.main_text(f"<body><div><h2>Title</h2><p>{prose}</p><p>{prose}</p></div><div><span>Tags</span></div></body>") == f"Title\n{prose.strip()}\n{prose.strip()}"
    assert [html_text.main_text(t) for t in (None, "", "<p>", "<!-- open", "</div>")] == [""] * 5
    assert html_text.main_text("only text") == "only text"


def test_marked_wrappers_and_teasers_do_not_hide_the_story():
    prose = ("Here is running text, with commas, and it goes on; quite long. " * 5).strip()
    story, menu = f"<p>{prose}</p><p>{prose}</p>", "<nav>" + "<a href='/'>A long entry of the menu</a> " * 60 + "</nav>"
    want = f"{prose}\n{prose}"
    for page in (f'<div class="has-sidebar">{story}</div>', f"<form>{story}</form>", f'<div class="has-sidebar"><nav>Home</nav><article>{story}</article></div>', f"<head><body>{story}"):
        assert html_text.main_text(f"<body>{page}</body>") == want
    assert want in html_text.main_text(f'<body>{menu}<div class="has-sidebar">{story}</div></body>')
    assert want in html_text.main_text(f"<body><div>{story}</div><article><p>A teaser.</p></article><article><p>One more.</p></article></body>")


def test_short_blocks_of_a_story_stay():
    prose = ("Some text that is long enough, " * 14)[:400]
    paragraphs, items = [prose.strip()] * 5, [f"Short item {i}" for i in range(5)]
    story, points = "".join(f"<p>{p}</p>" for p in paragraphs), "".join(f"<li>{i}</li>" for i in items)
    table = "<table><caption>Sizes</caption><tr><td>1</td><td>2</td></tr></table>"
    want = "\n".join([*paragraphs, *items, "Sizes", "1", "2"])
    assert html_text.main_text(f"<body><article>{story}<ul>{points}</ul>{table}</article></body>") == want
    assert html_text.main_text(f"<body><div>{story}<ul>{points}</ul>{table}</div><div><span>Tags</span></div></body>") == want
    assert html_text.main_text(f"<body>{story}<ul>{points}</ul>{table}</body>") == want
    sections = f"<section>{story}</section><section><ul>{points}</ul></section><section>{story}</section>"
    assert html_text.main_text(f"<body><div>{sections}</div></body>") == "\n".join([*paragraphs, *items, *paragraphs])


def test_comments_go_and_titles_stay():
    prose = ("Here is running text, with commas, and it goes on; quite long. " * 5).strip()
    story, want = f"<p>{prose}</p><p>{prose}</p>", f"{prose}\n{prose}"
    said = "".join(f"<article class='c'><p>I read this, and I liked it. {i}</p></article>" for i in range(3))  # made-up comments
    for page in (
        f'<article>{story}<div id="comments">{said}</div></article>', f'<article>{story}</article><div id="comments">{said * 30}</div>', f'<div>{story}</div><section class="comments">{said}</section>',
        f'<main>{story}<article class="comment"><p>So true.</p></article></main>',
    ):
        assert html_text.main_text(f"<body>{page}</body>") == want
    titled = f'<header class="entry-header"><h1>A title</h1><p>By someone</p></header>{story}'
    assert html_text.main_text(f"<body><header>Site</header><article>{titled}</article></body>") == f"A title\nBy someone\n{want}"
    assert html_text.main_text(f'<body><div class="site-header">Site</div><div><div class="post-header"><h1>A title</h1></div>{story}</div></body>') == f"A title\n{want}"


def test_deep_nesting_takes_linear_time():
    started = time.process_time()
    page = "<div>" * 60_000 + "Some text, here. " + "<div>x</b></span>" * 40_000  # about 1 MB, never closed
    assert html_text.main_text(page).startswith("Some text, here.")
    assert time.process_time() - started < 10


def test_pages_of_a_table(spark):
    rows = [(1, "u", "<p>One, two.</p>", "t"), (1, "u", "<p>One, two.</p>", "t"), (None, None, None, "t"), (2, "v", "", "t")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")
    found = html_text.extract_main_text(pages)
    assert as_rows(found, "page_id", "url", "text", "n_chars") == sorted([(1, "u", "One, two.", 9)] * 2 + [(None, None, "", 0), (2, "v", "", 0)], key=str)
    assert html_text.extract_main_text(pages.where("false")).count() == 0


def test_languages_of_held_out_texts(spark):
    rng = random.Random(2)
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["str", "end", "ung", "ich"], "cc": ["é", "eau", "ou", "ç"]}  # three invented languages
    text = lambda lang, n: " ".join("".join(rng.choices(syllables[lang], k=rng.randint(1, 4))) for _ in range(n))
    labelled = spark.createDataFrame([(text(lang, 60), lang) for lang in syllables for _ in range(20)] + [(None, "aa"), ("x", None)], "text string, lang string")
    parser = language_id.learn(labelled)
    tested = [(lang, text(lang, n)) for lang in syllables for n in (5, 50, 2000)] + [("und", t) for t in (None, "", "12 !?")]
    found = language_id.identify(spark.createDataFrame(tested, "lang_pred string, text string"), parser, ["lang_pred"]).collect()
    assert all(r.lang_pred == r.row.lang_pred and 0 <= r.score <= 1 for r in found)
    assert language_id.identify(labelled, language_id.learn(labelled.where("false")), ["text"]).where("lang_pred != 'und'").count() == 0


def test_every_language_gets_a_sample(spark):
    rows = spark.range(3000).selectExpr("'aa' as lang", "concat('kalo mitu ', repeat('ka', cast(id % 3 as int))) as text")
    few = spark.createDataFrame([("bb", "strend ungich"), ("cc", "12 !?"), (None, "x")], "lang string, text string")
    parser = language_id.learn(rows.union(few), sample_chars=30, text_chars=15)
    assert parser.languages == ["aa", "bb"]
    for n in range(2):  # one text, many times
        copies = spark.range(2000).selectExpr("'aa' as lang", f"'kalo {chr(97 + n)}' as text")
        assert language_id.learn(copies, sample_chars=30, text_chars=15).languages == ["aa"]


def test_texts_of_unknown_languages_stay(spark):
    docs = documents(spark)  # none of them is labelled
    kept = language_id.with_languages(docs)
    assert kept.columns == docs.columns
    assert as_rows(kept, "doc_id", "text", "lang") == sorted(((r.doc_id, r.text, None) for r in docs.collect() if language_id.letters(r.text)), key=str)


def test_missing_languages_are_filled_in(spark):
    rows = [("kalo mitu kalo", "aa"), ("strend ungich", "bb"), ("mitu kalo", None), ("ungich", None), ("kalo", "bb"), ("12", "aa"), (None, "aa")]
    kept = language_id.with_languages(spark.createDataFrame(rows, "text string, lang string"))
    assert as_rows(kept, "text", "lang") == sorted([*rows[:2], ("mitu kalo", "aa"), ("ungich", "bb"), ("kalo", "bb")], key=str)


def test_letters_and_marks():
    assert [language_id.letters(t) for t in ("½ ² ③ ٣", "\u0301", None, "")] == [""] * 4
    assert language_id.letters("हिन्दी, में!") == " हिन्दी में "


def test_large_alphabets_take_little_memory():
    rng = random.Random(8)
    letters = [chr(0x4E00 + i) for i in range(3000)]
    samples = {f"l{n}": " ".join("".join(rng.choices(letters[n * 100 :], k=4)) for _ in range(2000)) for n in range(20)}  # invented languages
    parser = language_id.Parser(samples)
    assert sum(t.base.nbytes + t.owner.nbytes + t.next.nbytes for t in parser.tables) < 20 << 20
    assert parser.guess([s[5000:5200] for s in samples.values()])["lang_pred"] == list(samples)


def test_suffix_automaton_knows_all_substrings():
    rng = random.Random(4)
    text = "".join(rng.choices("abc", k=60))
    parser = language_id.Parser({"x": text})
    for _ in range(300):
        tried = "".join(rng.choices("abc", k=rng.randint(1, 7)))
        assert (parser.phrases([tried])[0, 0] == 1) == (tried in text)
