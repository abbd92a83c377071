"""Page texts, unigram token counts and preference pairs."""

from __future__ import annotations

import itertools
import time

from corpus import documents

from contrail.llm.html_text import extract_text, main_text
from contrail.llm.preferences import preference_pairs
from contrail.llm.token_counts import UnigramCounter, count_tokens

PROSE = "The river was high in the spring and they had to wait for the boat that would take them over to the town."


def test_main_text_of_an_article():
    page = f"""<!DOCTYPE html><html><head><title>No</title><style>p{{}}</style><script>var a="</p><p>no</p>";</script></head><body>
    <header><a href="/">Home</a></header><nav><ul><li><a href='/a>b'>A</a></li></ul></nav><!-- <p>no</p> --><div class="cookie-notice">{PROSE}</div>
    <article class="post"><h1>Short &amp; sweet</h1><p>{PROSE}<p>Yes.<br>It <b>i</b>s&nbsp; so.</p><div class="ad">{PROSE}</div><p><a href="x">A link</a></p></article>
    <section id="comments"><p>{PROSE}</p></section><aside>{PROSE}</aside><form><p>{PROSE}</p></form><footer>&copy; me"""
    assert main_text(page) == f"Short & sweet {PROSE} Yes. It is so. A link"


def test_main_text_without_an_article():
    page = f"<body><ul class=menu><li>One<li>Two</ul><h2>Title</h2><p>{PROSE}</p><p>And so on.</p><p>{PROSE}</p><p><a href=x>{PROSE}</a></p><div class=footer>End</div>"
    assert main_text(page) == f"Title {PROSE} And so on. {PROSE}"
    assert [main_text(x) for x in (None, "", "<p", "<script>a", "<!-- a", "<nav>a b</nav>")] == ["", "", "", "", "", ""]


def test_main_text_inside_parts_named_for_the_layout():
    article = f'<article><div class="entry-header"><h1>Title</h1></div><p>{PROSE}</p><div class="related"><p>{PROSE}</p></div></article>'
    for name in ("content-sidebar-wrap", "has-sidebar", "social", "sidebar"):
        assert main_text(f'<div class="{name}">{article}</div>') == f"Title {PROSE}"
    assert main_text(f'<div class="has-sidebar"><p>{PROSE}</p><div class="sidebar"><p>{PROSE}</p></div></div>') == PROSE
    assert main_text(f"<aside>{article}</aside>") == ""
    assert main_text(f'{article}<div class="sidebar"><article>{PROSE}</article></div><div class="site-footer">{PROSE}</div>') == f"Title {PROSE}"


def test_extract_text_table(spark):
    pages = spark.createDataFrame([(1, "u", f"<article>{PROSE} é</article>", "x"), (2, None, None, "y")], "page_id long, url string, html string, text string")
    assert sorted(map(tuple, extract_text(pages).collect())) == [(1, "u", f"{PROSE} é", len(PROSE) + 2), (2, None, "", 0)]


def test_token_counts_against_all_cuts():
    scores = {"▁": -2.0, "▁a": -2.5, "a": -3.1, "b": -3.3, "ab": -4.0, "ba": -4.2, "▁ab": -4.5, "bab": -5.9, "abba": -7.7}
    counter = UnigramCounter(scores)
    found = ["".join(x) for n in range(1, 7) for x in itertools.product("ab", repeat=n)]
    for word, count in zip(found, counter.count(found), strict=True):
        marked = "▁" + word
        cuts = []
        for bits in itertools.product([0, 1], repeat=len(word)):
            ends = [i + 1 for i, cut in enumerate(bits) if cut] + [len(marked)]
            pieces = [marked[a:b] for a, b in zip([0, *ends], ends)]
            if all(p in scores for p in pieces):
                cuts.append((sum(scores[p] for p in pieces), len(pieces)))
        best = max(cuts)[0]
        assert count in {n for score, n in cuts if abs(score - best) < 1e-9}
    assert counter.count([None, "", " \n", "é", "a é"]) == [0, 0, 0, 3, 4]


def test_token_counts_table(spark, tmp_path):
    import os

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    got = {r.doc_id: (r.n_words, r.n_tokens) for r in count_tokens(documents(spark, [(1, "the the"), (2, None), (3, "the")]), path).collect()}
    assert got == {1: (2, 2 * got[3][1]), 2: (0, 0), 3: (1, got[3][1])}


def test_preference_pairs(spark):
    # Made-up chats.
    schema = "conv_id long, turn long, role string, text string"
    start = [(0, "system", "Be kind."), (1, "user", "Hi")]
    chosen = {1: [*start, (2, "assistant", "Hello"), (3, "user", "Bye")], 2: start, 3: start, 5: [(None, None, None)]}
    rejected = {1: [*start, (2, "assistant", "What"), (3, "user", "Bye")], 2: start, 4: start}
    sides = [spark.createDataFrame([(c, *t) for c, turns in side.items() for t in turns] * 2, schema) for side in (chosen, rejected)]
    got = {r.conv_id: r for r in preference_pairs(*sides).collect()}
    prompt = "<|system|>\nBe kind.<|end|>\n<|user|>\nHi<|end|>\n"
    assert (got[1].prompt_turns, got[1].prompt) == (2, prompt)
    assert got[1].chosen == "<|assistant|>\nHello<|end|>\n<|user|>\nBye<|end|>\n"
    assert [got[1].chosen[s.start:s.end] for s in got[1].chosen_trained] == ["Hello<|end|>\n"]
    assert [got[1].rejected[s.start:s.end] for s in got[1].rejected_trained] == ["What<|end|>\n"]
    assert (got[2].prompt, got[2].chosen, got[2].rejected) == (prompt, "", "")
    assert (got[3].prompt, got[3].chosen, got[3].rejected) == ("", prompt, "")
    assert (got[4].prompt, got[4].chosen, got[4].rejected) == ("", "", prompt)
    assert got[5].chosen == "<|user|>\n<|end|>\n"
    assert preference_pairs(*[s.where("false") for s in sides]).count() == 0


def test_broken_markup_loses_no_text_and_takes_no_time():
    start = time.process_time()
    for broken in ("<a ", "<a x='", '<p title="', "<script ", "<! ", "</p ", "<!-- ", "<a b= "):
        main_text(broken * (1_000_000 // len(broken)))
    assert time.process_time() - start < 60  # reading on to the end from every tag would take hours
    # Made-up attributes with stray quotes.
    for attributes in ("title=it's", 'title="5" tall"', "data-x='a>b' y=\"<i>\"", "a = 'b' c"):
        assert main_text(f"<article><p {attributes}>{PROSE}</p><p>{PROSE}</p></article>") == f"{PROSE} {PROSE}"


def test_a_class_name_alone_does_not_empty_an_article():
    assert main_text(f'<main><section class="share-price-report"><p>{PROSE}</p></section></main>') == PROSE
    assert main_text(f'<main><p>{PROSE}</p><section class="comments"><p>{PROSE}</p></section></main>') == PROSE
