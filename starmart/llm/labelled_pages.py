"""Made-up web pages whose elements say whether they are main content.

The attribute ``data-content`` labels an element and everything below it, until an element below has
a label of its own: 1 is main content, 0 is not.
"""

LABEL = "data-content"

_MENU = (
    '<nav data-content="0"><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li>'
    '<li><a href="/c">About us</a></li></ul></nav>'
)
_LONG = (
    "The river rose slowly through the night and by the morning it had reached the lower steps of "
    "the old mill, where the keeper had already carried the sacks of grain to the upper floor."
)
_SHORT = "Nobody was hurt, the mayor said."
_COMMENT = (
    "I lived near that mill for years and it has flooded before, thanks for writing about it, my "
    "grandmother used to tell the story of the great flood of her childhood."
)

# What interrupts articles, by the class names that pages give it.
_CLUTTER = (
    "ad ads advert advertisement sponsored promo banner share social related recommended sidebar "
    "widget newsletter subscribe signup cookie consent notice alert popup modal comments comment "
    "replies discussion breadcrumb navigation menu nav footer header copyright"
)
_INTERRUPTIONS = "".join(
    f'<p>{_SHORT}</p><div class="{name}" data-content="0"><p>{_LONG}</p></div>'
    for name in _CLUTTER.split()
)

LABELLED_PAGES = [
    # An article interrupted by every kind of clutter, one at a time.
    f"""<html><body data-content="0"><article data-content="1"><h1>Mill</h1><div><p>{_LONG}</p></div>
    {_INTERRUPTIONS}<div class="text"><p>{_LONG}</p></div></article></body></html>""",
    # A news page: article beside a menu, an advert and a footer.
    f"""<html><body data-content="0">{_MENU}<div class="ad" data-content="0">Buy two, get one.</div>
    <article data-content="1"><h1>High water</h1><p>{_LONG}</p><p>{_SHORT}</p><p><b>{_SHORT}</b></p>
    <blockquote>{_LONG}</blockquote><div><p>{_LONG}</p><div><p>{_SHORT}</p></div></div>
    <section><h2>Then</h2><p>{_LONG} <a href="/d">{_SHORT}</a></p></section></article>
    <footer data-content="0">&copy; Mill Times</footer></body></html>""",
    # An article with a sidebar, sharing buttons and readers' comments inside it.
    f"""<html><body data-content="0"><header class="site-header banner" data-content="0">Mill Times
    <p>{_SHORT}</p></header>{_MENU}<main data-content="1"><article data-content="1"><h1>Flood</h1>
    <p>{_LONG}</p><ul><li>{_SHORT}</li><li>{_SHORT}</li></ul><p>{_LONG}</p>
    <div class="share social buttons" data-content="0">Share this</div>
    <aside data-content="0"><h3>More</h3><p>{_LONG}</p></aside>
    <section class="comments" id="comments" data-content="0"><h2>Comments</h2>
    <div class="comment" data-content="0"><p>{_COMMENT}</p></div></section></article></main>
    <aside class="sidebar widget" data-content="0"><p>{_LONG}</p></aside>
    <footer class="footer" data-content="0"><p>{_SHORT}</p></footer></body></html>""",
    # A blog without semantic elements.
    f"""<html><body data-content="0"><div id="header" class="header masthead" data-content="0">Blog
    </div><div id="menu" class="menu navigation nav" data-content="0"><a href="/">Home</a></div>
    <div class="post content entry article" id="content" data-content="1"><h2>Water</h2>
    <p>{_LONG}</p><p>{_SHORT}</p><table><tr><td>{_SHORT}</td></tr></table><pre>{_SHORT}</pre></div>
    <div id="sidebar" class="sidebar related recommended" data-content="0"><p>{_LONG}</p></div>
    <div id="footer" class="footer copyright" data-content="0">{_SHORT}</div></body></html>""",
    # Notices, forms and promotions around and inside the text.
    f"""<html><body data-content="0"><div class="cookie notice consent banner" id="cookies"
    role="dialog" data-content="0"><p>We use cookies. {_LONG}</p></div>
    <main data-content="1"><article data-content="1"><h1>Notes</h1><p>{_LONG}</p>
    <form class="newsletter subscribe signup" data-content="0"><label>Your address</label>
    <p>{_LONG}</p><button data-content="0">Send</button></form><p>{_LONG}</p>
    <form data-content="0">Name <input><textarea></textarea><select></select></form>
    <form data-content="0"><p>{_SHORT}</p><input></form><p>{_LONG}</p>
    <form data-content="0"><input><button data-content="0">Go</button></form>
    <div class="advert ads advertisement sponsored promo" data-content="0"><p>{_LONG}</p></div>
    <p>{_SHORT}</p><figure><figcaption>{_SHORT}</figcaption></figure></article></main>
    <div class="popup modal overlay" data-content="0"><p>{_SHORT}</p></div></body></html>""",
    # Breadcrumbs, tags and replies.
    f"""<html><body data-content="0"><div class="breadcrumb breadcrumbs" data-content="0">A / B</div>
    <article class="post" data-content="1"><header data-content="0"><p>{_SHORT}</p></header>
    <h1>Mill</h1><div class="body text"><p>{_LONG}</p><p>{_LONG}</p><ol><li>{_SHORT}</li></ol></div>
    <footer data-content="0">{_SHORT}</footer></article>
    <div class="replies responses discussion comment" data-content="0"><p>{_COMMENT}</p>
    <p>{_LONG}</p></div><div class="alert message notice" role="alert" data-content="0">{_SHORT}</div>
    <div role="navigation" data-content="0"><a href="/x">Next</a></div></body></html>""",
    # Text directly in the body, without any telling name.
    f"""<html><body data-content="1"><h1>Mill</h1><p>{_LONG}</p><p>{_SHORT}</p>{_MENU}
    <footer data-content="0">{_SHORT}</footer></body></html>""",
    f"""<html><body data-content="1"><h1>Flood</h1>{_LONG}<br>{_LONG}<ul><li>{_SHORT}</li></ul>
    </body></html>""",
    # Divisions that only their text tells apart.
    f"""<html><body data-content="0"><div data-content="0"><a href="/">Home</a> <a href="/b">News</a>
    </div><div data-content="1"><h1>Mill</h1><p>{_LONG}</p><p>{_SHORT}</p></div>
    <div data-content="0">Mill Times</div></body></html>""",
    f"""<html><body data-content="0"><div data-content="0"><div data-content="0">Mill Times</div>
    <section data-content="1"><h2>Water</h2><p>{_LONG}</p><p>{_LONG}</p></section>
    <div data-content="1"><p>{_LONG}</p></div><div data-content="1"><p>{_SHORT} {_SHORT}</p></div>
    <div data-content="0"><a href="/x">{_SHORT}</a> <a href="/y">{_SHORT}</a></div></div>
    <div data-content="0">Mill Times, all rights reserved.</div></body></html>""",
]
