import random

from liqscope.llm import site_tree
from tests.llm.rows import sentence

PAGES = "page_id long, url string, html string, low string"


def test_repeated_branches_go_and_articles_stay(spark):
    rng = random.Random(1)
    rows, truth = [], {}
    for i in range(60):
        body = [sentence(rng, 30) for _ in range(rng.randint(1, 5))]
        truth[i] = "\n".join([f"Title {i} & more", *body])
        story = "".join(f"<p>{p[:20]}<b>{p[20:]}</b>\n</p>" for p in body)
        rows.append((i, f"https://site{i % 3}.example/{i}", f"""<html><head><title>x</title></head><body>
            <nav><ul><li><a href='/'>Home</a><li><a href='/a'>About</a></ul></nav>
            <div class="box7"><p>We use small files to remember you.</p></div>
            <article><h1>Title {i} &amp;   more</h1>{story}</article>
            <div class="sidebar"><p>Read next: {i}</p></div><script>var a = "<p>";</script><style>p {{}}</style>
            <footer>All the best, {2000 + i % 4}</footer></body></html>""", "x"))
    found = {r.id: r.text for r in site_tree.extract(spark.createDataFrame(rows, PAGES)).collect()}
    assert found == truth


def test_names_of_furniture_do_not_cut_articles(spark):
    rng = random.Random(4)
    menu = "<div class='menu'><a href='/'>Home</a> <a href='/a'>About</a></div>"
    layouts = ["<form action='/'>{menu}<div><h2>{title}</h2>{story}</div></form>",
               "<div class='layout with-sidebar'>{menu}<div class='content no-sidebar'>{title}{story}</div></div>",
               "{menu}<article><div class='entry-header'><h2>{title}</h2></div>{story}</article>",
               "{menu}<div class='entry-header'><h1>{title}</h1></div><div>{story}</div>"]
    rows, truth = [], {}
    for i in range(80):
        body = [sentence(rng, 30) for _ in range(rng.randint(1, 4))]
        truth[i] = "\n".join([f"Title {i}", *body])
        page = layouts[i % 4].format(menu=menu, title=f"Title {i}", story="".join(f"<p>{p}</p>" for p in body))
        rows.append((i, f"https://site{i % 4}.example/{i}", f"<body>{page}<footer>All the best</footer></body>", None))
    # Comments whose layout and texts both vary are no fixed part of the site.
    for i in range(80, 100):
        kinds = "".join(f"<{t}>{sentence(rng, 2)}</{t}>" for t in rng.sample(["p", "h3", "h4", "pre", "h5", "h6"], 4))
        story = sentence(rng, 40)
        truth[i] = story + "\n" + "\n".join(site_tree.blocks(site_tree.parse(kinds)))
        rows.append((i, f"https://varied.example/{i}", f"<div>{story}</div><div class='comments'>{kinds}</div>", None))
    found = {r.id: r.text for r in site_tree.extract(spark.createDataFrame(rows, PAGES)).collect()}
    assert found == truth


def test_a_head_may_lack_its_end_tag():
    head = "<html><head><meta charset=utf-8><title>Name</title><style>p {}</style><script>var a = '<p>'</script>"
    for page in (f"{head}<body><p>Text</p></body>", f"{head}<p>Text", f"{head}</head><body><p>Text",
                 "<head><title>Name</head><body><p>Text", "<p>Text"):
        assert site_tree.blocks(site_tree.parse(page)) == ["Text"]


def test_custom_elements_and_stray_quotes_lose_no_text():
    for page in ("<svg-icon name='x'></svg-icon><p>Whole text</p>", "<template-card><p>Whole text</p></template-card>",
                 "<p title=it's>Whole text</p>", "<p title='a > b' lang = \"<\">Whole text</p>", "<svg/><p>Whole text</p></svg>"):
        expected = [] if page.startswith("<svg/>") else ["Whole text"]
        assert site_tree.blocks(site_tree.parse(page)) == expected
    assert site_tree.blocks(site_tree.parse("<p>x</p>" + "<p a='b' " * 20000)) == ["x", " ".join(["<p a='b'"] * 20000)]


def test_registered_report_counts_code_points(spark, tmp_path):
    spark.createDataFrame([(1, "http://a.example", "<p>\u00e9t\u00e9 &#128512;", None), (2, None, None, None)], PAGES).write.parquet(f"{tmp_path}/pages.parquet")
    rows = {r.page_id: (r.text, r.n_chars) for r in site_tree.page_texts(spark, str(tmp_path)).collect()}
    assert rows == {1: ("\u00e9t\u00e9 \U0001f600", 5), 2: ("", 0)}


def test_odd_pages(spark):
    rows = [(1, None, None, None), (2, "x", "", None), (3, "http://a.example", "plain &lt;text&gt; \n here", None),
            (4, None, "<p>one<p>two</i></div><br>three<!-- no -->", None), (5, "http://b.example", "<div>" * 5000 + "deep", None)]
    found = {r.id: r.text for r in site_tree.extract(spark.createDataFrame(rows, PAGES)).collect()}
    assert found == {1: "", 2: "", 3: "plain <text> here", 4: "one\ntwo three", 5: "deep"}
    assert site_tree.extract(spark.createDataFrame([], PAGES)).count() == 0
