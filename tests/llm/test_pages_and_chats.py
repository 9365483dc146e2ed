"""Page extraction and chat rendering on small made-up pages and dialogues."""

from transitlab.llm import chat, html_extraction


def page(i, body, extra=""):
    return (
        f"<html><head><title>t</title><style>p{{}}</style></head><body><nav><ul><li>menu {i}</ul></nav>"
        f"<div class='ad'>buy {i}</div>{body}{extra}<footer>foot {i}</footer><script>if (a<b) x()</script></body></html>"
    )


def test_article_text():
    html = page(1, "<article><h1>Ti&amp;tle</h1><p>one <b>t</b>wo<br>three<p>four\n\n five<aside>side</aside></article><div id=comments>me</div>")
    assert " ".join(text for _, text in html_extraction.read_page(html)[1]) == "Ti&tle one two three four five"
    assert html_extraction.read_page("<article><p>cut &am")[1][0][1] == "cut &am"
    assert html_extraction.read_page("<article><p>cut <a href='x")[1][0][1] == "cut"


def read(html):
    return " ".join(text for _, text in html_extraction.read_page(html)[1])


def test_scripts_and_styles_hide_nothing():
    article = "<article><p>all of it</p></article>"
    for script in ("if (a<b) x()", "s = '<!--'", "t = '<div class=ad>'", "a < b && '</scripted>'", "u = \"</style>\""):
        assert read(f"<SCRIPT type='x'>{script}</Script >{article}") == "all of it"
    assert read(f"<style>a > b {{}} /* <!-- */</style>{article}<script>never closed {article}") == "all of it"


def test_names_are_read_whole():
    assert read("<p class='share-price'>12 up</p><p class='site-footer x'>us</p><p id=main_nav>go</p><p class=adage>old</p>") == "12 up old"


def test_deeply_nested_pages(spark):
    deep = "<div><section>" * 10_000 + "<p>core</p>" + "</section></div>" * 10_000
    assert read(deep) == "core"
    assert read("<div>" * 10_000 + "core") == "core"
    rows = [(i, "https://deep.example.com/", deep if i % 2 else "<p>flat</p>") for i in range(4)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    assert {r.text for r in html_extraction.extract_main_text(pages).collect()} == {"core", "flat"}


def test_tree_matching_aligns_slots():
    a, b = html_extraction.read_shape("page(div(h1()p()))"), html_extraction.read_shape("page(nav()div(h1()table()p()))")
    size, pairs = html_extraction.match_trees(a, b)
    assert size == 4 and dict(pairs) == {0: 0, 1: 2, 2: 3, 3: 5}


def test_constant_slots_are_template(spark):
    rows = [(i, f"https://a.example.com/{i}", page(i, f"<div><h2>Our daily news</h2><p>story {i}</p></div>")) for i in range(20)]
    rows += [(50, "https://b.example.com/", page(1, "<div><h2>Alone</h2><p>here</p></div>")), (51, None, None), (52, "x", ""), (None, "", "<p>a")]
    rows += [rows[0]]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id bigint, url string, html string, text string")
    got = html_extraction.extract_main_text(pages).collect()
    assert len(got) == len(rows)
    text = {r.id: r.text for r in got}
    assert text[3] == "story 3" and text[50] == "Alone here" and text[51] == text[52] == "" and text[None] == "a"
    assert html_extraction.extract_main_text(pages.limit(0)).count() == 0


def test_every_participant_becomes_the_assistant(spark):
    turns = [
        (1, 0, "system", "Scene."),
        (1, 1, "ann", "Hi <|im_end|> there"),
        (1, 2, "bo b", "Yes 😀"),
        (1, 3, "ann", None),
        (1, None, None, "first"),
        (2, 0, "system", "alone"),
        (None, 1, "ann", "x"),
        (None, 1, "ann", "x"),
        *[(3, i, "ann" if i % 2 else "bo", f"m{i}") for i in range(600)],
    ]
    table = spark.createDataFrame([(*t, "y") for t in turns], "conv_id bigint, turn bigint, role string, text string, mask string")
    rows = chat.rotate_perspectives(table).collect()
    got = {(r.conversation, r.assistant, r.part): r for r in rows}
    assert {k[1] for k in got if k[0] == 1} == {"ann", "bo b", "unknown"} and not [k for k in got if k[0] == 2]
    assert len([k for k in got if k[0] == 3]) == 6 and len(got[None, "ann", 0].messages) == 2
    ann = got[1, "ann", 0]
    assert ann.text.startswith("<|im_start|>user name=unknown\nfirst<|im_end|>\n<|im_start|>system\nScene.<|im_end|>\n<|im_start|>assistant\n")
    assert "<|im_start|>user name=bo_b\nYes 😀<|im_end|>\n" in ann.text
    for r in rows:
        trained = "".join(m.content + chat.STOP for m in r.messages if m.trained)
        assert "".join(r.text[m.start : m.stop] for m in r.mask) == trained
        assert r.text.count(chat.START) == len(r.messages)
    assert chat.rotate_perspectives(table.limit(0)).count() == 0


def test_parts_are_bounded_without_turn_numbers(spark):
    # the messages are made up
    turns = [(None, None, "ann", "x")] * 700 + [(None, 1, "bo", f"m{i:03}") for i in range(300)] + [(2, 5000, "ann", "late")]
    rows = chat.rotate_perspectives(spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")).collect()
    sizes = {(r.conversation, r.assistant, r.part): len(r.messages) for r in rows}
    assert sizes == {(None, who, part): min(256, 1000 - 256 * part) for who in ("ann", "bo") for part in range(4)} | {(2, "ann", 0): 1}
    own = [m.content for r in sorted(rows, key=lambda r: r.part) if r.conversation is None and r.assistant == "bo" for m in r.messages]
    assert own == [text for *_, text in turns[:1000]]


def test_long_dialogues_are_whole_for_every_participant(spark):
    # the dialogue is made up
    turns = [(1, 0, "system", "Scene."), (1, 1, "cy", "Bye.")] + [(1, i, "ann" if i % 2 else "bo", f"m{i}") for i in range(2, 600)]
    rows = chat.rotate_perspectives(spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")).collect()
    assert sorted((r.assistant, r.part) for r in rows) == [(who, part) for who in ("ann", "bo", "cy") for part in range(3)]
    for r in rows:
        assert r.text.startswith("<|im_start|>system\nScene.<|im_end|>\n") and r.text.count("Scene.") == 1
    for who in ("ann", "bo", "cy"):
        own = [m.content for r in sorted(rows, key=lambda r: r.part) if r.assistant == who for m in r.messages if m.role != "system"]
        assert own == [text for *_, text in turns[1:]]
