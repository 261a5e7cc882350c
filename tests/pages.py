"""Small stored pages of a made-up statistics site, written for the tests.

Whitespace is significant: several fields are the second text node of an
element, and the first is the blank before the label.
"""

SITE = "http://stats.example.com"
LISTING_TEMPLATE = SITE + "/statistics/events/completed?page=%d"

LISTING = """<html><body>
<a class="b-link b-link_style_black" href="http://stats.example.com/event/1">One</a>
<a class="b-link_style_black extra b-link" href="/event/2">Two</a>
<a class="b-link b-link_style_black" href="http://stats.example.com/event/1">One again</a>
<a class="b-link b-link_style_white" href="/event/3">wrong style</a>
<a class="b-link_style_black" href="/event/4">one class only</a>
<a class="b-link b-link_style_black">no href</a>
</body></html>"""

EVENT = """<html><body>
<ul>
  <li class="b-list__box-list-item">
    <i>Date:</i>
    March 02, 2024
  </li>
  <li class="b-list__box-list-item">
    <i>Location:</i>
    Lyon, France
  </li>
</ul>
<a class="b-flag b-flag_style_green" href="/fight/1">followed</a>
<a class="b-flag b-flag_style_other" href="/fight/2">not followed</a>
</body></html>"""

FIGHT = """<html><body><section><div><div>
  <div>
    <div class="b-fight-details__person">
      <i class="b-fight-details__person-status"> W </i>
      <h3><a href="/f/1">Ana Alder </a></h3>
      <p class="b-fight-details__person-title"> "The Axe" </p>
    </div>
    <div class="b-fight-details__person">
      <i class="b-fight-details__person-status"> L </i>
      <h3><a href="/f/2">Bo Birch </a></h3>
      <p class="b-fight-details__person-title"> </p>
    </div>
  </div>
  <div class="b-fight-details__content">
    <p>
      <i class="b-fight-details__text-item_first"> <i>Method:</i> <i> KO/TKO </i> </i>
      <i> <i>Round:</i> 2 </i>
      <i> <i>Time:</i> 4:35 </i>
      <i> <i>Time format:</i> 3 Rnd (5-5-5) </i>
      <i> <i>Referee:</i> <span> Cy Cedar </span> </i>
    </p>
    <p> <i>Details:</i> Punch to Head </p>
  </div>
  <section>Totals</section>
  <section><table><tbody><tr>
    <td><p>Ana Alder</p><p>Bo Birch</p></td>
    <td><p> 1 </p><p> 0 </p></td>
    <td><p> 30 of 55 </p><p> 12 of 40 </p></td>
    <td><p> 54% </p><p> 30% </p></td>
    <td><p> 41 of 70 </p><p> 20 of 49 </p></td>
  </tr></tbody></table></section>
</div></div></section></body></html>"""

EXPECTED_ROW = {
    "fight_link": "http://stats.example.com/fight/1",
    "date": "March 02, 2024",
    "location": "Lyon, France",
    "method": "KO/TKO",
    "round": "2",
    "time": "4:35",
    "time_format": "3 Rnd (5-5-5)",
    "referee": "Cy Cedar",
    "details": "Punch to Head",
    "name_1": "Ana Alder",
    "name_2": "Bo Birch",
    "stage_name_1": '"The Axe"',
    "stage_name_2": "",
    "win_loss_1": "W",
    "win_loss_2": "L",
    "kd_1": "1",
    "kd_2": "0",
    "sig_str_1": "30 of 55",
    "sig_str_2": "12 of 40",
    "total_str_1": "41 of 70",
    "total_str_2": "20 of 49",
}

# Fight-page mutations: (name, old text, new text).
MUTATIONS = {
    "no_referee_span": ("<span> Cy Cedar </span>", ""),
    "no_method_value": ("<i> KO/TKO </i>", ""),
    "empty_second_title": ('<p class="b-fight-details__person-title"> </p>', '<p class="b-fight-details__person-title"></p>'),
    "break_in_first_title": (' "The Axe" ', ' "The<br/>Axe" '),
    "no_blank_before_round": ("<i> <i>Round:</i> 2 </i>", "<i><i>Round:</i> 2 </i>"),
    "no_totals_section": ("<section>Totals</section>", ""),
    "no_tbody": ("<tbody>", ""),
}


def mutate(name: str) -> str:
    old, new = MUTATIONS[name]
    html = FIGHT.replace(old, new)
    if name == "no_tbody":
        html = html.replace("</tbody>", "")
    assert html != FIGHT
    return html


def store(spark, pages, start_id=1):
    """A crawl_pages DataFrame holding (url, html) pairs as successful fetches."""
    import datetime as dt

    from fightlake.sources.tables import CRAWL_PAGES_SCHEMA

    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [
        (start_id + i, url, t0 + dt.timedelta(minutes=i), t0 + dt.timedelta(minutes=i, seconds=5), 200, "text/html", html)
        for i, (url, html) in enumerate(pages)
    ]
    return spark.createDataFrame(rows, CRAWL_PAGES_SCHEMA)
