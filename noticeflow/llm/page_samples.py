"""Small labelled table of page blocks, from which the main-text tree learns.

The pages are made up for training. Article text stands in elements with the
attribute `data-main`; every other block is to be left out.
"""

MAIN_MARK = "data-main"

_LONG = "The council met on Tuesday to discuss the new bridge and agreed that work will begin before the winter comes."
_MENU = "<nav><ul><li><a href='/'>Home</a></li><li><a href='/n'>News</a></li><li><a href='/c'>Contact us</a></li></ul></nav>"
_FOOT = "<footer>&copy; Example press. All rights reserved to the owners of this site and to their partners.</footer>"

PAGES = (
    f"""<body>{_MENU}<div class="ad">Buy two pairs of shoes and get the third one free today.</div>
    <article data-main><h1>A new bridge</h1><p>{_LONG}</p><p>Agreed.</p><p>{_LONG} {_LONG}</p><p>Work starts soon.</p></article>
    {_FOOT}</body>""",
    f"""<body><header><h1>Example press</h1><p>News from the whole region, every single day of the year.</p></header>
    <main data-main><h1>Storm</h1><p>Rain.</p><p>See <a href="/map">the map</a> for roads.</p><ul><li>North road</li><li>Mill lane</li></ul>
    <p><a href="/full">Full list of closed roads</a></p></main>
    <aside><h2>Popular</h2><p>{_LONG}</p></aside>{_FOOT}</body>""",
    f"""<body><div class="menu"><a href="/">Home</a> <a href="/b">Blog</a></div><h1 data-main>My summer garden</h1>
    <p data-main>{_LONG}</p><p data-main>It was a good year.</p><p data-main>{_LONG} {_LONG}</p>
    <p><a href="/1">Older post</a></p><p><a href="/2">Newer post</a></p>
    <div class="comments"><p>{_LONG}</p><p>Nice!</p></div>{_FOOT}</body>""",
    f"""<body><div id="cookie-notice">We use cookies to make this site better for you. <a href="/ok">Accept</a></div>
    <article><header data-main><h1>Market day</h1></header><p data-main>{_LONG}</p><div class="share"><a href="/s">Share</a> this story</div>
    <p data-main>Stalls open at nine.</p><section class="comments"><h2>Comments</h2><p>{_LONG} {_LONG}</p></section></article>
    <form><p>Sign up for our letter with all the news of the week.</p></form></body>""",
    f"""<body><p><a href="/">Start</a> | <a href="/all">All pages</a></p><div><div data-main>{_LONG} {_LONG}</div>
    <div data-main>{_LONG}</div></div><p><a href="/imprint">Imprint</a></p></body>""",
    f"""<body><nav>{_LONG}</nav><article data-main><p>Yes.</p></article><footer><p>{_LONG}</p><p>Bye.</p></footer></body>""",
    # Pages without telling names, where only the blocks around a block tell what it is.
    f"""<body><div><a href="/">Home</a></div><div>Est. 1990</div><div><a href="/all">All the news of today</a></div>
    <div data-main>{_LONG}</div><div data-main>So be it.</div><div data-main>{_LONG} {_LONG}</div><div data-main>They left at noon.</div>
    <div data-main>{_LONG}</div><div><a href="/a">More about the bridge</a></div><div>Page 1 of 7</div><div><a href="/b">Next page</a></div></body>""",
    f"""<body><table><tr><td><a href="/x">Sports</a></td></tr><tr><td>Since last week</td></tr><tr><td><a href="/y">Weather for all regions</a></td></tr></table>
    <div data-main>{_LONG} {_LONG}</div><div data-main>Nobody was hurt.</div><div data-main>{_LONG}</div>
    <div><a href="/z">Write to us</a></div><div>Made by hand</div><div><a href="/q">Terms of use</a></div></body>""",
)
