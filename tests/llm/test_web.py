"""URL filters and main-text extraction. All addresses and pages are made up for the tests."""

import html
import math
import random
import re
from collections import Counter, defaultdict
from urllib.parse import urlsplit

import pytest

from brinelab.llm import urls as url_filters
from brinelab.llm.frames import named
from brinelab.llm.jobs import page_texts
from brinelab.llm.outline import Outline
from brinelab.llm.pruning import ScoredPage
from brinelab.llm.style_tree import (
    extract_main_text,
    extract_page_nodes,
    build_site_style_tree,
)
from brinelab.llm.tables import read_text_table
from brinelab.llm.urls import (
    evaluate_on_holdout,
    classify_urls,
    lexical_features,
    train_url_classifier,
)
from tests.llm.samples import (
    collect_ordered_rows,
    random_sentence,
    read_stored_rows,
    table,
)

LABELLED_URLS_SCHEMA = "url string, blocked boolean"
RULES_SCHEMA = "host string, path string, verdict string"
PAGES_SCHEMA = "url string, html string"


def test_longest_matching_rule_takes_precedence(spark):
    rules = [("net", "/", "block"), ("Example.net", "/en/", "allow")]
    rules += [("org", "/fr/", "allow"), ("org", "/fr/", "block")]
    rules += [
        ("any.test", None, "block"),
        (None, "/", "block"),
        ("com", "/", None),
        ("net", "/", "block"),
    ]
    cases = {
        "http://A.Example.NET/en/1?x=/#y": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://badexample.net/en/1": ("badexample.net", "/en/1", "net/", "block"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://example.net?next=http://b.net/": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "x://org/fr/": ("org", "/fr/", "org/fr/", "block"),
        "http://ÄNY.any.test#/": ("Äny.any.test", "", "any.test", "block"),
        "http://example.com/": ("example.com", "/", None, "allow"),
        f"http://{'a.' * 50_000}net/": (f"{'a.' * 50_000}net", "/", "net/", "block"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    untrained_classifier = train_url_classifier(table(spark, [], LABELLED_URLS_SCHEMA))
    rules = table(spark, rules, RULES_SCHEMA, False)
    rows = collect_ordered_rows(
        classify_urls(
            table(spark, [(url,) for url in [*cases, *cases]], "url string"),
            rules,
            untrained_classifier,
        )
    )
    assert [
        (row["host"], row["path"], row["rule"], row["verdict"]) for row in rows
    ] == 2 * list(cases.values())
    assert (
        classify_urls(
            table(spark, [], "url string"), rules, untrained_classifier
        ).collect()
        == []
    )


def test_lexical_features(spark):
    urls_df = table(spark, [("http://aa-1.bb/x/y.php?a=1&b=%20",)], "url string")
    row = urls_df.select(named(lexical_features())).first()
    assert (
        row.url_length,
        row.host_depth,
        row.path_depth,
        row.n_parameters,
        row.n_escapes,
    ) == (32, 2, 2, 2, 1)
    assert row.host_digit_ratio == pytest.approx(1 / 7)
    assert row.host_entropy == pytest.approx(
        4 / 7 * math.log2(7 / 2) + 3 / 7 * math.log2(7)
    )


def test_features_and_suffix_statistics_match_reference(spark):
    rng = random.Random(0)

    def random_url_part(alphabet, separator, max_segments):
        return separator.join(
            "".join(rng.choices(alphabet, k=2))
            for _ in range(rng.randint(1, max_segments))
        )

    def entropy(text):
        return -sum(
            n / len(text) * math.log2(n / len(text)) for n in Counter(text).values()
        )

    def char_ratio(text, alphabet):
        return sum(character in alphabet for character in text) / len(text)

    urls = [
        f"http://{random_url_part('a1-', '.', 3)}/{random_url_part('p.', '/', 3)}?{random_url_part('%1', '&', 3)}"
        for _ in range(300)
    ]
    labels = {url: rng.random() < 0.3 for url in urls}
    labelled_df = table(spark, labels.items(), LABELLED_URLS_SCHEMA)
    labels_by_key = defaultdict(list)
    for url, fold, *features in labelled_df.select(
        "url", url_filters._host_fold(), *named(lexical_features())
    ).collect():
        _, host, path, query, _ = urlsplit(url)
        size_features = [
            *map(len, (url, host, path, query)),
            host.count(".") + 1,
            path.count("/"),
        ]
        char_features = [
            char_ratio(url, "1"),
            char_ratio(host, "1"),
            char_ratio(host, "a"),
            host.count("-"),
            entropy(url),
            entropy(host),
        ]
        assert features == pytest.approx(
            [*size_features, *char_features, query.count("&") + 1, url.count("%11")]
        )
        extension = ".p" if path.endswith(".p") else ""
        for kind, suffix in enumerate([host[-2:], host[-5:], extension]):
            for other_fold in set(range(url_filters.N_FOLDS)) - {fold}:
                labels_by_key[f"{kind}:{suffix}", other_fold].append(labels[url])
    statistics = {
        row[:2]: row.figures
        for row in url_filters._suffix_statistics(labelled_df, 0.25).collect()
    }
    assert statistics.keys() == labels_by_key.keys()
    for key, group_labels in labels_by_key.items():
        assert statistics[key] == pytest.approx(
            [
                (sum(group_labels) + 5) / (len(group_labels) + 20),
                math.log(1 + len(group_labels)),
            ]
        )


def test_classifier_generalizes_to_unseen_hosts(spark):
    rng = random.Random(0)

    def make_example(seed):
        name = random_sentence(seed, 2).replace(" ", "")
        suffix = "test"
        query = ""
        if (kind := rng.randrange(6)) == 0:
            name = f"{rng.getrandbits(60):x}"
        elif kind == 1:
            suffix = "junk"
        elif kind == 2:
            query = "?" + "&".join(f"{key}=x" for key in "abcde")
        return (
            f"https://{name}.{suffix}/{random_sentence(-seed, 2).replace(' ', '/')}{query}",
            kind < 3,
        )

    examples = [make_example(seed) for seed in range(1200)]
    labelled_df = table(
        spark,
        [*examples[:900], examples[0], (None, True), ("http://a.test/", None)],
        LABELLED_URLS_SCHEMA,
    )
    classifier = train_url_classifier(labelled_df, max_training_urls=600, trees=8)
    holdout_df = table(
        spark,
        [*examples[900:], (None, False), ("", False), ("x" * 200_000, False)],
        LABELLED_URLS_SCHEMA,
    )
    rows = collect_ordered_rows(
        classify_urls(holdout_df, table(spark, [], RULES_SCHEMA, False), classifier)
    )
    assert (
        sum((row["verdict"] == "block") == row["blocked"] for row in rows[:300]) >= 294
    )
    assert all(0 <= row["block_probability"] <= 1 for row in rows)
    report = evaluate_on_holdout(labelled_df, trees=4).first()
    assert (
        130 < report.n_urls < 230
        and min(report.accuracy, report.precision, report.recall) > 0.95
    )


def make_page_without_markup_hints(page_id):
    """Build a page whose markup does not distinguish the main content from boilerplate."""
    return f"""<div><a href=/>Home</a> <a href=/news>News</a></div><p>We use biscuits on this site.</p>
        <div><div><h2>Summary</h2><p>{random_sentence(page_id, 30)}</p><ul><li>{random_sentence(-page_id, 4)}</ul></div>
        <div><p>{random_sentence(1000, 200)}</p><div>Visitor {page_id}</div></div></div><div>Made by nobody.</div>"""


def test_detects_per_host_boilerplate_from_entropy_alone(spark):
    pages = [
        (
            f"http://{'BIG' if n % 2 else 'big'}.test/{n}",
            make_page_without_markup_hints(n),
        )
        for n in range(1, 9)
    ]
    pages += [pages[0], ("http://single.test/", make_page_without_markup_hints(1))]
    rows = collect_ordered_rows(
        extract_main_text(table(spark, pages, PAGES_SCHEMA), trust_markup=False)
    )
    expected_texts = [
        f"Summary\n\n{random_sentence(n, 30)}\n\n{random_sentence(-n, 4)}"
        for n in (*range(1, 9), 1)
    ]
    assert [row["text"] for row in rows[:9]] == expected_texts
    assert (
        rows[9]["text"].startswith("Home News\n\n")
        and expected_texts[0] in rows[9]["text"]
    )


def test_importance_scores_equal_style_and_block_entropies(spark):
    pages = [
        ("http://a.test/", f"<p>same</p><p>{n:04}</p>{'<ul></ul>' * (n % 2)}")
        for n in range(4)
    ]
    root = (
        build_site_style_tree(extract_page_nodes(table(spark, pages, PAGES_SCHEMA)))
        .filter("n_pages = 4")
        .first()
    )
    assert (root.n_styles, root.presentation, root.content, root.information) == (
        2,
        0.5,
        0.5,
        4.0,
    )


def test_removes_dynamic_boilerplate_but_keeps_short_content_blocks(spark):
    def make_blocks(page_id):
        return [
            random_sentence(10 * page_id + i, 4 if i < 2 else 40)
            for i in range(3 + page_id % 5)
        ]

    def make_page(page_id):
        headline, lead, *body = make_blocks(page_id)
        return f"""<div><div>{random_sentence(-page_id, 6)}</div>
            <div><h1>{headline}</h1><div>{lead}</div><div><p>{"<p>".join(body)}</div></div>
            <div><ul><li>{random_sentence(-100 - page_id, 2)}<li>{random_sentence(-200 - page_id, 2)}</ul></div></div>"""

    pages_df = table(
        spark,
        [("http://a.test/", make_page(page_id)) for page_id in range(1, 11)],
        PAGES_SCHEMA,
    )
    texts = [
        row["text"]
        for row in collect_ordered_rows(extract_main_text(pages_df, trust_markup=False))
    ]
    assert texts == ["\n\n".join(make_blocks(page_id)) for page_id in range(1, 11)]


def test_keeps_variable_and_deeply_nested_content_on_large_site(spark):
    def make_blocks(page_id):
        return [
            random_sentence(page_id, 80),
            f"note {page_id}",
            *(f"item {page_id} {item}" for item in range(1 + page_id % 25)),
        ]

    def make_page(page_id):
        body, note, *items = make_blocks(page_id)
        return f"<article><p>{body}</p>{'<div>' * 9}{note}{'</div>' * 9}<div>{'<p>'.join(items)}</div></article>"

    rows = collect_ordered_rows(
        extract_main_text(
            table(
                spark,
                [("http://a.test/", make_page(n)) for n in range(2000)],
                PAGES_SCHEMA,
            )
        )
    )
    assert [row["text"] for row in rows] == [
        "\n\n".join(make_blocks(page_id)) for page_id in range(2000)
    ]


def test_html_parsing_matches_browser_behaviour(spark):
    long_text = random_sentence(1, 200_000)
    cases = {
        "<title>T</title><script>a='</p>'</script><STYLE>p{}</STYLE><!-- <p>no --><p>yes": "yes",
        "A &amp;lt; &#66;&eacute;": "A &lt; Bé",
        "<p>one\n two<b>three<br>four<p title='a>b'>1 < 2</p></i></div>tail": "one twothree four\n\n1 < 2\n\ntail",
        "<header>H</header><nav><p>N</nav><article><header><h1>T</h1></header>B<footer>F</footer></article>": "T\n\nB",
        "<p>text</p><div class='ad x'>A</div><aside>S</aside><div id=comments><article>C</article></div>": "text",
        "<form><div class=has-sidebar><main><p>in <button>Go</button>a form</main></div></form>": "in a form",
        "<p>a<span hidden>b<span>c</span>d</span>e<div style='display: none'>f</div><form>g</form>": "ae",
        "<table><tr><td class=menu>m<td>cell<tr><td>next</table><ul><li class=ad>x<li>y</ul>": "cell\n\nnext\n\ny",
        "<p>cut off <a href='x": "cut off",
        "<div>" * 5000 + "deep": "deep",
        f"<article><p>{long_text}</p></article>": long_text,
        "<nav>only a menu</nav>": "",
        "": "",
        None: "",
    }
    pages = [
        (f"http://site{site_id}.test/" if site_id else None, page)
        for site_id, page in enumerate(cases)
    ]
    assert [
        row["text"]
        for row in collect_ordered_rows(
            extract_main_text(table(spark, pages, PAGES_SCHEMA))
        )
    ] == list(cases.values())
    assert extract_main_text(table(spark, [], PAGES_SCHEMA)).collect() == []


def test_keeps_main_content_wrapped_in_boilerplate_markup(spark):
    layouts = [
        "<nav>Home</nav><div class='layout has-sidebar'><div>{story}</div><div class=sidebar>{short}</div></div>",
        "<form><div class=share-enabled>{story}</div></form><div hidden>{long}</div>",
        "<main><div class='post comments-open'>{story}</div></main><nav>{long}</nav>",
        "<article>{story}</article><div id=comments><div>{long}</div></div>",
    ]
    page_fields = [
        {
            "story": random_sentence(n, 60),
            "short": random_sentence(-n, 5),
            "long": random_sentence(n + 50, 90),
        }
        for n in range(6)
    ]
    pages = [
        (f"http://{'many' if n else 'single'}{site_id}.test/", layout.format(**fields))
        for site_id, layout in enumerate(layouts)
        for n, fields in enumerate(page_fields)
    ]
    rows = collect_ordered_rows(extract_main_text(table(spark, pages, PAGES_SCHEMA)))
    assert [row["text"] for row in rows] == [
        fields["story"] for fields in page_fields
    ] * len(layouts)


def test_selects_first_article_when_scores_tie(spark):
    page = "<article class=one><p>same size</p></article><article class=two><p>also nine</p></article>"
    assert [
        row["text"]
        for row in collect_ordered_rows(
            extract_main_text(table(spark, [(None, page)], PAGES_SCHEMA))
        )
    ] == ["same size"]


def make_misleading_pages():
    """Yield (URL, HTML, expected text) for 20 pages per layout, with misleading class names, IDs or entropies."""
    thread = "<div><b>{name}</b><p>{remark}</p></div><div><p>{essay}</p></div>"
    article = "<article><h1>{title}</h1><p>{body}</p>%s</article>"
    layouts = [
        (article % "<section id=related-work><p>{part}</p></section>", ["{part}"]),
        (article % "<section id=social-history><p>{part}</p></section>", ["{part}"]),
        (article % "<section class=notice><p>{essay}</p></section>", ["{essay}"]),
        (
            "<main><h1>{title}</h1><p>{body}</p><h2 class=section-header>{name}</h2></main>",
            ["{name}"],
        ),
        (
            article
            % "<pre><code>x <span class=hljs-comment>y</span> <i class=comment>z</i></code></pre>",
            ["x y z"],
        ),
        (
            article % "<h2 class=title>Ingredients</h2><p>{part}</p>",
            ["Ingredients", "{part}"],
        ),
        (
            article % "<table><tr><th>The cook's full name<tr><td>{name}</table>",
            ["The cook's full name", "{name}"],
        ),
        (article % "<div class=ad-slot>{name}</div><div>Share this page</div>", []),
        (article % f"<section id=comments>{thread}</section>", []),
        (article % "" + "<ol class=commentlist><li>{remark}<li>{essay}</ol>", []),
        (article % "" + f"<div id=responses>{thread}</div>", []),
        (article % "" + "<ol><li>{remark}<li>{essay}</ol>", []),
        (
            f"<div class=entry><h1>{{title}}</h1><p>{{body}}<p>{{essay}}!</div><div>{thread}</div>",
            ["{essay}!"],
        ),
    ]
    word_counts = {
        "title": 5,
        "body": 80,
        "part": 12,
        "name": 2,
        "remark": 20,
        "essay": 120,
    }
    for site_id, (layout, blocks) in enumerate(layouts):
        for page_id in range(20):
            fields = {
                name: random_sentence(1000 * page_id + n_words, n_words)
                for name, n_words in word_counts.items()
            }
            page = f"<div><a>Home</a> <a>Archive</a></div>{layout}<div>Made by nobody.</div>".format(
                **fields
            )
            yield f"http://site{site_id}.test/", page, "\n\n".join(
                ["{title}", "{body}", *blocks]
            ).format(**fields)


def test_keeps_full_article_and_removes_comments_despite_misleading_markup(spark):
    pages = list(make_misleading_pages())
    rows = collect_ordered_rows(
        extract_main_text(table(spark, [page[:2] for page in pages], PAGES_SCHEMA))
    )
    assert {
        url for (url, _, expected), row in zip(pages, rows) if row["text"] != expected
    } == set()


def reference_main_texts(pages):
    """Yield the main text of each page of a single host, using an in-memory style tree."""
    outlines = [Outline(page) for page in pages]
    tree = defaultdict(list)

    def get_node_path(outline, node_index):
        node = outline.nodes[node_index]
        return (
            (*get_node_path(outline, node.parent), node.kind, node.number)
            if node_index
            else ()
        )

    def get_node_texts(outline, node_index):
        return {
            text
            for block_node_index, text in outline.blocks
            if block_node_index == node_index
        }

    def score_node(outline, node_index):
        occurrences = tree[get_node_path(outline, node_index)]
        node_texts = get_node_texts(outline, node_index)
        n = len(occurrences)
        style_counts = Counter(tuple(other.nodes[i].style) for other, i in occurrences)
        block_counts = Counter(
            text for occurrence in occurrences for text in get_node_texts(*occurrence)
        )
        total_chars = sum(len(text) * count for text, count in block_counts.items())
        redundancy = (
            sum(
                len(text) * count * math.log(count, n)
                for text, count in block_counts.items()
            )
            if n > 1
            else 0
        )
        list_flags = [
            "li" in o.nodes[i].style
            or any(c.parent == i and c.number > 1 for c in o.nodes)
            for o, i in occurrences
        ]
        return vars(outline.nodes[node_index]) | {
            "chars": sum(map(len, node_texts)),
            "n_blocks": len(node_texts),
            "n_pages": n,
            "n_styles": len(style_counts),
            "repetition": sum(list_flags) / n,
            "presentation": (
                -sum(
                    count / n * math.log(count / n, n)
                    for count in style_counts.values()
                )
                if n > 1
                else 1
            ),
            "content": 1 - redundancy / max(total_chars, 1),
            "information": (total_chars - redundancy) / n,
        }

    for outline in outlines:
        for node_index in range(len(outline.nodes)):
            tree[get_node_path(outline, node_index)].append((outline, node_index))
    for outline in outlines:
        keep_mask = ScoredPage(
            [
                score_node(outline, node_index)
                for node_index in range(len(outline.nodes))
            ],
            0.5,
            0.25,
            False,
        ).kept()
        yield "\n\n".join(
            text for node_index, text in outline.blocks if keep_mask[node_index]
        )


def test_random_sites_match_in_memory_style_tree(spark):
    rng = random.Random(0)

    def make_subtree(depth):
        seeds = [rng.randrange(rng.choice([2, 999])) for _ in range(rng.randint(0, 3))]
        blocks = (f"<p>{random_sentence(seed, 3 + 7 * depth)}" for seed in seeds)
        children = (make_subtree(depth + 1) for _ in range(rng.randint(0, 3 - depth)))
        tag = rng.choice(["div", "div", "section", "article"])
        return f"<{tag}>{''.join([*blocks, *children])}</{tag}>"

    sites = [
        sorted(
            {f"<div>Menu</div>{make_subtree(0)}{make_subtree(1)}" for _ in range(size)}
        )
        for size in (1, 4, 90)
    ]
    pages = [
        (f"http://site{site_id}.test/", page)
        for site_id, site in enumerate(sites)
        for page in site
    ]
    rows = collect_ordered_rows(
        extract_main_text(table(spark, pages, PAGES_SCHEMA), trust_markup=False)
    )
    assert [row["text"] for row in rows] == [
        text for site in sites for text in reference_main_texts(site)
    ]


def extract_article_text(page):
    blocks = re.split(
        "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
    )
    return "\n\n".join(
        " ".join(html.unescape(block).split()) for block in blocks if block.strip()
    )


def test_extracts_full_articles_from_sample_pages(spark, small):
    texts = {
        row.page_id: (row.text, row.n_chars)
        for row in page_texts(spark, small).collect()
    }
    for page in read_stored_rows(small, "pages"):
        assert texts[page["page_id"]] == (
            extract_article_text(page),
            len(extract_article_text(page)),
        )


def test_style_tree_extracts_most_sample_articles_without_markup_hints(spark, small):
    rows = extract_main_text(
        read_text_table(spark, small, "pages"), trust_markup=False
    ).collect()
    assert all(extract_article_text(row) in row.text for row in rows)
    # Some hosts have too few pages to infer a template.
    assert sum(row.text == extract_article_text(row) for row in rows) >= 0.95 * len(
        rows
    )
