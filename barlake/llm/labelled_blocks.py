"""A small labelled table of page blocks, from which the block classifier learns.

The pages are made up. Blocks marked ``data-main`` belong to the main text.
"""

LABELLED_PAGES = (
    """<html><head><title>Harbour wall repaired</title></head><body>
<header><a href="/">The Daily Lantern</a> <a href="/sub">Subscribe</a></header>
<nav><ul><li><a href="/n">News</a></li><li><a href="/s">Sport</a></li></ul></nav>
<article><h1 data-main>Harbour wall repaired</h1>
<p data-main>The harbour wall was repaired on Monday after two winters of storms had opened a gap near the old lighthouse.</p>
<p data-main>Work is over.</p>
<p data-main>Fishermen said the <a href="/w">new wall</a> was higher than the one their grandparents had known, and that it would hold.</p>
<p data-main><a href="/report">The full report</a></p></article>
<aside><p>Most read this week: how a small town learned to love its pigeons again.</p></aside>
<div class="comments"><p>I walked there yesterday and the view is still as lovely as it was when I was a child.</p></div>
<footer><p>All rights reserved. The Daily Lantern is printed every morning except on public holidays.</p></footer></body></html>""",
    """<body><div class="cookie-notice"><p>We use cookies to remember your choices and to count our visitors.</p><button>Accept</button></div>
<main><h2 data-main>Bread in a day</h2><p data-main>Mix flour, water and salt.</p><ul><li data-main>Rest for an hour</li><li data-main>Fold twice</li></ul>
<div class="ad"><p>Sharp knives for every kitchen, delivered to your door within two days of your order.</p></div>
<p data-main>Bake until the crust sounds hollow when you knock on its underside with a knuckle.</p>
<form><p>Send me a recipe every week</p></form></main><div class="menu"><p>Home</p></div></body>""",
    """<body><table><tr><td><a href="/1">Start</a> <a href="/2">Archive</a> <a href="/3">Contact</a></td></tr></table>
<p data-main>My grandfather kept bees behind the railway station, where nobody else wanted to grow anything at all.</p>
<p data-main>In spring he opened the hives one by one and listened, as other people listen at the door of a sleeping child.</p>
<p data-main>He never wore gloves.</p>
<p data-main>When he grew old, the neighbours carried the boxes for him and he told them where to set each of them down.</p>
<p><a href="/4">Older posts</a> <a href="/5">Newer posts</a></p><p><a href="/6">Privacy</a></p></body>""",
    """<body><p><a href="/a">Weather</a></p><p><a href="/b">Roads and trains today</a></p><p><a href="/c">Markets</a></p>
<div><p data-main>The council voted by nine to four to keep the night bus, which nurses and bakers use more than anyone else.</p>
<p data-main>Tickets stay at their old price until the end of the year, when the council will look at the figures again.</p></div>
<div role="alert"><p>You have two free articles left this month, so sign in to read on without limits.</p></div>
<div id="sidebar"><p>Our editors choose five long reads for a quiet weekend at home or on the train.</p></div></body>""",
)
