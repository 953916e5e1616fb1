"""Made-up web pages whose main text is known, to learn from."""

from __future__ import annotations

from random import Random

# What pages hold besides their article: the elements used for it and the names that sites give to them.
EXTRAS = {
    "menu": ("nav nav ul div", "nav menu navbar navigation topnav breadcrumb breadcrumbs links mainmenu tabs pagination"),
    "header": ("header header div", "header masthead branding logo topbar site top"),
    "footer": ("footer footer div", "footer foot copyright colophon legal bottom imprint"),
    "sidebar": ("aside aside div section", "sidebar side widget related recommended popular archive tags more aside rail"),
    "notice": ("div div section p", "cookie cookies consent notice alert gdpr popup modal overlay privacy warning message"),
    "advert": ("div div aside section ins", "ad ads advert advertisement adsense promo promotion sponsored sponsor banner adbox"),
    "form": ("form form div", "newsletter subscribe signup search login contact form register"),
    "share": ("div ul section", "social share sharing follow buttons tools"),
    "comments": ("section div ol", "comments comment discussion replies responses respond disqus thread feedback"),
}
ARTICLES = ("article article article main div div section td", "article content post entry story main body text blog page news hentry")
WRAPPERS = "wrapper container page row inner outer layout wrap grid col"
MAIN = "data-main"


def _words(draw: Random, n: int) -> str:
    said = ["".join(draw.choices("aeiounrstlmd", k=draw.choice((2, 2, 3, 4, 6, 8, 11)))) for _ in range(n)]
    return " ".join(word + draw.choice(("", "", "", "", "", "", ",")) for word in said)


def _prose(draw: Random, sentences: int) -> str:
    return " ".join(_words(draw, draw.randint(1, 22)).capitalize() + "." for _ in range(sentences))


def _links(draw: Random, n: int, item: str) -> str:
    made = [f'<a href="/{i}">{_words(draw, draw.randint(1, 4))}</a>' for i in range(n)]
    return "".join(f"<li>{link}</li>" for link in made) if item == "li" else " | ".join(made)


def _element(draw: Random, kinds: tuple[str, str], inside: str, named: float, mark: str = "") -> str:
    tag = draw.choice(kinds[0].split())
    name = ""
    if draw.random() < (named if tag not in ("div", "section", "ul", "p", "td") else max(named, 0.9)):
        name = f' {draw.choice(("class", "class", "id"))}="{"-".join(draw.sample(kinds[1].split(), draw.choice((1, 1, 2))))}"'
    return f"<{tag}{name}{mark}>{inside}</{tag}>"


def _extra(draw: Random, kind: str) -> str:
    named = 0.6
    if kind == "menu":
        inside = "<ul>" + _links(draw, draw.randint(2, 12), "li") + "</ul>" if draw.random() < 0.7 else _links(draw, draw.randint(2, 9), "")
    elif kind == "header":
        inside = f"<h1>{_words(draw, 2)}</h1>" * draw.randint(0, 1) + f"<p>{_words(draw, draw.randint(1, 9))}</p>"
    elif kind == "footer":
        inside = draw.choice(("&copy; ", "")) + draw.choice((_words(draw, 3), _prose(draw, 1))) + _links(draw, draw.randint(0, 5), "")
    elif kind == "sidebar":
        inside = f"<h3>{_words(draw, 2)}</h3><ul>{_links(draw, draw.randint(2, 9), 'li')}</ul>" + f"<p>{_prose(draw, 2)}</p>" * draw.randint(0, 2)
    elif kind == "advert":
        inside = draw.choice((_prose(draw, draw.randint(1, 4)), f"<p>{_prose(draw, 2)}</p>", f'<a href="/x">{_words(draw, 6)}</a>'))
    elif kind == "notice":
        inside = draw.choice(("<p>{}</p>", "{}")).format(_prose(draw, draw.randint(1, 3))) + "<button>ok</button>" * draw.randint(0, 1)
    elif kind == "form":
        inside = f"<p>{_prose(draw, 1)}</p><label>{_words(draw, 2)}</label><input name=q>" + "<input>" * draw.randint(0, 3)
    elif kind == "share":
        inside = _links(draw, draw.randint(2, 6), draw.choice(("li", "")))
    else:
        reply = ("div li article p", "comment reply response author user")
        inside = f"<h3>{_words(draw, 2)}</h3>" + "".join(
            _element(draw, reply, f"<b>{_words(draw, 1)}</b><p>{_prose(draw, draw.randint(1, 4))}</p>", 0.7)
            for _ in range(draw.randint(1, 6)))
    return _element(draw, EXTRAS[kind], inside, named)


def _article(draw: Random) -> str:
    m = " " + MAIN
    parts = [f"<h1{m}>{_words(draw, draw.randint(1, 9))}</h1>"] * (draw.random() < 0.85)
    for _ in range(draw.choice((1, 1, 2, 3, 5, 8, 14))):
        kind = draw.random()
        if kind < 0.78:
            link = f' <a href="/y">{_words(draw, 2)}</a>' * (draw.random() < 0.2)
            parts.append(f"<p{m}>{_prose(draw, draw.choice((1, 1, 2, 4, 9)))}{link}</p>")
        elif kind < 0.85:
            parts.append(f"<h2{m}>{_words(draw, draw.randint(1, 6))}</h2>")
        elif kind < 0.9:
            parts.append(f"<ul{m}>" + "".join(f"<li{m}>{_words(draw, draw.randint(1, 9))}</li>" for _ in range(4)) + "</ul>")
        elif kind < 0.93:
            parts.append(f"<blockquote{m}><p{m}>{_prose(draw, 2)}</p></blockquote>")
        elif kind < 0.95:
            parts.append(f"<table{m}><tr{m}><td{m}>{_words(draw, 2)}</td><td{m}>{_words(draw, 1)}</td></tr></table>")
        else:
            parts.append(_extra(draw, draw.choice(("advert", "share", "notice", "form", "sidebar"))))
    if draw.random() < 0.15:
        parts = [f"<div{m}>{''.join(parts)}</div>"]
    if draw.random() < 0.1:
        parts.append(_extra(draw, "comments"))
    return _element(draw, ARTICLES, "".join(parts), 0.5, m)


def compose_page(seed: int) -> str:
    """A page whose main text lies in elements with the attribute ``MAIN``, and in no others."""
    draw = Random(seed)
    before = [_extra(draw, kind) for kind, share in (("notice", 0.3), ("header", 0.5), ("menu", 0.9), ("advert", 0.5), ("form", 0.2))
              if draw.random() < share]
    draw.shuffle(before)
    after = [_extra(draw, kind) for kind, share in (("share", 0.2), ("sidebar", 0.4), ("comments", 0.4), ("advert", 0.2), ("form", 0.2))
             if draw.random() < share]
    draw.shuffle(after)
    middle = [_article(draw), *after]
    if draw.random() < 0.2:
        middle.insert(0, _extra(draw, "sidebar"))
    body = "".join(middle)
    for _ in range(draw.choice((0, 0, 1, 2))):
        body = f'<div class="{draw.choice(WRAPPERS.split())}">{body}</div>'
    closing = [_extra(draw, "footer")] * (draw.random() < 0.9) + [_extra(draw, "notice")] * (draw.random() < 0.1)
    return f"<html><head><title>{_words(draw, 3)}</title></head><body>{''.join(before)}{body}{''.join(closing)}</body></html>"
