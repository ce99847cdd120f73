"""Small web pages, made up to train the main-text model, in common layouts.

``data-main`` marks the elements that hold the article; ``data-main="no"`` marks what is inside such an
element but does not belong to the text.
"""

_SENTENCE = "The river rose again after two days of rain, and the road to the valley was closed. "
_LONG = f"<p>{_SENTENCE * 3}</p><p>{_SENTENCE}</p><p>Nobody was hurt.</p>"
_LINKS = "<ul><li><a href='/a'>Home</a></li><li><a href='/b'>News</a></li><li><a href='/c'>About us</a></li></ul>"
_COMMENTS = f"<div class='comment'><p class='author'>Ann</p><p>{_SENTENCE}</p></div><div class='comment reply'><p>I agree.</p></div>"

PAGES = [
    f"""<html><body><nav>{_LINKS}</nav><div class='ad'>Buy two, pay for one.</div><article data-main><h1>River
    rises</h1>{_LONG}<blockquote>{_SENTENCE}</blockquote></article><footer>&copy; The Valley Post. All rights reserved.</footer></body></html>""",
    f"""<html><body><header class='site-header'><div class='logo'>Valley Post</div><nav class='menu main-nav'>{_LINKS}</nav></header>
    <div class='wrapper'><main data-main><article><header><h1>River rises</h1></header><section>{_LONG}<ul><li>Bring water.</li><li>Stay
    at home.</li></ul></section><section class='comments' id='comments' data-main='no'><h3>Comments</h3>{_COMMENTS}</section></article></main>
    <aside class='sidebar'><h3>Most read</h3>{_LINKS}<p>{_SENTENCE}</p></aside></div><footer class='footer'><p>Contact</p>{_LINKS}</footer></body></html>""",
    f"""<html><body><div id='cookie-notice' class='cookie banner consent notice'><p>We use cookies to improve this site.</p><button>OK</button></div>
    <div id='header' class='header'><p>Valley Post</p></div><div id='nav' class='navigation menu'>{_LINKS}</div><div id='container'><div id='content'
    class='post content' data-main><h1>River rises</h1><h2>Two days of rain</h2>{_LONG}<div class='ad advert advertisement' data-main='no'><p>Sponsored: {_SENTENCE}</p></div>
    {_LONG}<div class='share social' data-main='no'><a href='/s'>Share</a></div></div><div id='sidebar' class='sidebar widget'><p>{_SENTENCE}</p></div></div>
    <div id='footer' class='footer copyright'><p>&copy; 2020 Valley Post</p></div></body></html>""",
    f"""<html><body><div class='breadcrumb'><a href='/'>Home</a> / <a href='/n'>News</a></div><div class='page'><div class='article-body entry-content
    story text' data-main><h1>River rises</h1><div>{_LONG}</div><table><tr><th>Day</th><td>Level</td></tr></table><pre>a = 1</pre>
    <aside class='related' data-main='no'><h4>Related</h4>{_LINKS}</aside></div><form class='newsletter subscribe'><p>Get our letter every day.</p><label>Mail</label></form>
    <div class='comments discussion responses'>{_COMMENTS}</div><section class='promo banner ads sponsor'><p>{_SENTENCE}</p></section></div></body></html>""",
    f"""<html><body><header><p>Valley Post</p></header><article data-main><h1>River rises</h1>{_LONG}<aside data-main='no'><p>{_SENTENCE}</p></aside>
    <div class='ads' data-main='no'><p>{_SENTENCE}</p></div>{_LONG}<div class='comments' data-main='no'>{_COMMENTS}</div></article></body></html>""",
    "<p data-main>Nobody was hurt.</p>",
    "<body><nav>Menu</nav><article data-main><p>Nobody was hurt.</p></article><aside>More news</aside><footer>Contact</footer></body>",
    "<body><header><h1>Valley Post</h1></header><article data-main><header><h1>River rises</h1></header><p>Nobody was hurt.</p></article></body>",
    "<body><div class='notice'>Old page</div><div class='sidebar'>Links</div><main data-main><p>Nobody was hurt.</p></main><form><p>Mail</p></form></body>",
    """<article data-main><h1>River rises</h1><p>Nobody was hurt.</p><section class='comments' data-main='no'><p>Good.</p><p>I agree.</p></section></article>
    <div class='sidebar'><p>Most read</p></div><form><label>Mail</label></form><div class='cookie'>Cookies</div>""",
    """<body><div class='footer'>Contact</div><article data-main><p>Nobody was hurt.</p><aside class='sidebar' data-main='no'>Links</aside>
    <div class='comments' data-main='no'><div class='comment'>Good.</div></div><div class='newsletter' data-main='no'>Subscribe</div></article></body>""",
    f"<html><body data-main><h1>River rises</h1>{_LONG}{_SENTENCE}</body></html>",
    f"""<html><body><div role='navigation'>{_LINKS}</div><div role='main' data-main><h1>River rises</h1>{_LONG}<figure><figcaption>The bridge
    on Monday.</figcaption></figure></div><div role='complementary'><p>{_SENTENCE}</p></div><form id='search' class='search login'><p>Search the site</p>
    </form><div role='contentinfo'><p>{_SENTENCE}</p></div><div class='popup modal alert notice'><p>{_SENTENCE}</p></div></body></html>""",
    f"""<html><body><nav>{_LINKS}</nav><article data-main><h1>River rises</h1><p>Yes.</p>{_LONG}<form data-main='no'><p>Write to us</p></form>
    <nav data-main='no'>{_LINKS}</nav><footer data-main='no'><p>Filed under news</p></footer></article><section id='comments' class='comments'><h2>3 comments</h2><div
    class='comment'><p>{_SENTENCE}</p></div><div class='comment'><p>Good.</p></div></section><footer><p>{_SENTENCE}</p></footer></body></html>""",
]
