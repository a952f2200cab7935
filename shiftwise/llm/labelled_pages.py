"""Small labelled pages that the page-text classifier learns from.

The pages are made up. Blocks inside an element with ``data-main`` are main
text, unless a nested ``data-rest`` takes them out again; all others are not.
The attributes are read for labels only.
"""

PROSE = (
    "The river rose slowly during the night and by morning the lower fields were under water.",
    "Nobody in the village had seen a flood like it for thirty years, and few had sandbags ready.",
    "Short.",
    "Volunteers carried furniture upstairs while the children counted the boats that passed the school.",
    "It rained again. Then it stopped.",
)
LINKS = "".join(f'<li><a href="/{word}">{word}</a></li>' for word in ("Home", "News", "Sport", "About us", "Contact"))
PARAGRAPHS = "".join(f"<p>{text}</p>" for text in PROSE)
LINKED = f'<p>{PROSE[0]} <a href="/more">More on the flood</a></p><p><a href="/map">See the map</a></p>'
REMARKS = "".join(f"<p>{text}</p>" for text in (
    "I was there and it was much worse than this article says, believe me.", "Agreed!", "Thanks for writing this up."))
NOTICES = (
    "We use cookies on this site to count our visitors.",
    "This website will be offline for maintenance on Sunday from two to four in the morning.",
    "By reading on you accept our terms and our privacy policy.",
    "Subscribe to our newsletter and get the best stories every week.",
)
LEGAL = ("© 2024 Valley Herald. All rights reserved.", "Copyright Valley Herald", "Imprint")
#: Main text with a word or two that notices use as well.
CLOSE_TO_NOTICES = (
    "The mayor read the terms of the contract aloud, and nobody at the table found a reason to object to them.",
    "Engineers chose the site for the new dam after they had measured the depth of the valley in nine places.",
)

LABELLED_PAGES = (
    f"<head><title>Flood</title></head><body><nav><ul>{LINKS}</ul></nav><div class='ad'>Buy one boat and get two "
    f"paddles for free, this week only.</div><article data-main=1><h1>The flood</h1>{PARAGRAPHS}</article>"
    "<footer>All rights reserved by the Valley Herald and its owners.</footer></body>",
    f"<body><header><h1>Valley Herald</h1><p>News from the valley since 1911</p></header><main data-main=1><h2>Flood"
    f"</h2>{PARAGRAPHS}{LINKED}</main><aside><h3>Read next</h3><ul>{LINKS}</ul><p>{PROSE[1]}</p></aside>"
    "<form><label>Your name</label><button>Send</button></form><footer><p>Imprint</p></footer></body>",
    f"<body><div id='menu'>{LINKS}</div><div class='cookie-notice'><p>We use cookies to make this site better for you "
    f"and our partners.</p></div><div class='content' data-main=1><h1>Flood</h1>{LINKED}{PARAGRAPHS}</div>"
    f"<div class='comments'><h3>Comments</h3>{REMARKS}</div><div class='sidebar'><p>{PROSE[3]}</p></div></body>",
    f"<body><article data-main=1><h1>Flood</h1>{PARAGRAPHS}<div class='advert' data-rest=1><p>{PROSE[1]}</p></div>"
    f"{LINKED}<section class='comments' data-rest=1>{REMARKS}</section><div class='share' data-rest=1>Share this</div>"
    f"<p>Short.</p><nav data-rest=1>{LINKS}</nav></article></body>",
    f"<body><table><tr><td>{LINKS}</td></tr><tr><td data-main=1>{PARAGRAPHS * 2}</td></tr></table><p>Imprint</p>"
    f"<ul>{LINKS}</ul></body>",
    f"<body><p><a href='/'>Valley Herald</a></p><div data-main=1>{PARAGRAPHS[:-17]}{PARAGRAPHS}</div>"
    f"<p><a href='/a'>Next</a></p><p><a href='/b'>Previous</a></p><p>Imprint</p></body>",
    f"<body><article data-main=1><p>Short.</p>{LINKED}<h2>Sources</h2><ul>{LINKS}</ul></article></body>",
    f"<body><div class='post' data-main=1>{LINKED}<p>Short.</p></div></body>",
    f"<body><main data-main=1><p><a href='/map'>See the map</a></p>{PARAGRAPHS}<p>Short.</p></main></body>",
    f"<body>{LINKS}<article data-main=1>{LINKED}</article><p><a href='/a'>Next</a></p></body>",
    f"<body><form id='page'><div id='menu'>{LINKS}</div><article data-main=1><h1>Flood</h1>{PARAGRAPHS}</article>"
    f"<div class='comments'>{REMARKS}</div><footer>Imprint</footer></form></body>",
    f"<body><div class='content has-sidebar'><article data-main=1>{LINKED}{PARAGRAPHS}</article></div>"
    f"<div class='sidebar'><p>{PROSE[3]}</p></div></body>",
    f"<body><div class='layout sidebar-right'><main data-main=1><h1>Flood</h1>{PARAGRAPHS}</main><aside><p>{PROSE[1]}</p>"
    f"<ul>{LINKS}</ul></aside></div><section class='comments'><article>{REMARKS}</article></section></body>",
    f"<body><p data-main=1>{PROSE[0]}</p></body>",
    f"<body><ul>{LINKS}</ul><div data-main=1><p>{PROSE[3]}</p><p>{PROSE[1]}</p></div></body>",
    # Pages whose notices and legal lines stand in plain elements.
    *(f"<body><ul>{LINKS}</ul><div>{notice}</div><div data-main=1>{heading}{PARAGRAPHS}<p>{close}</p></div><div>{legal}</div></body>"
      for notice in NOTICES for heading in ("", "<h1>The flood</h1>") for legal, close in zip(LEGAL, CLOSE_TO_NOTICES * 2)),
    *(f"<body><div data-main=1><p>{close}</p>{PARAGRAPHS}</div><p>{notice}</p><ul>{LINKS}</ul><p>{legal}</p></body>"
      for notice, legal, close in zip(NOTICES, LEGAL * 2, CLOSE_TO_NOTICES * 2)),
    *(f"<body><article data-main=1><h1>Flood</h1><p>{notice}</p>{PARAGRAPHS}</article></body>" for notice in NOTICES),
)
