"""HTML builders for each built-in site's review pages. All content is synthetic test data."""

from datetime import datetime


def kakaomap_item(content, date="2025.07.03.", rating="4.0"):
    return (
        '<li><span class="starred_grade"><span class="screen_out">별점</span>'
        f'<span class="screen_out">{rating}</span></span><span class="screen_out">9</span>'
        f'<span class="txt_date">{date}</span><p class="desc_review">{content}</p>'
        '<ul class="photos"><li><img alt="a > b"></li></ul></li>'
    )


def kakaomap_page(items):
    return f'<ul class="list_review">{"".join(items)}</ul>'


def navermap_item(content, date="2025년 7월 3일", rating="별점4.5점", tags=()):
    spans = "".join(f'<span class="pui__V8F9nN">{tag}</span>' for tag in tags)
    return (
        f'<li class="EjjAW place_apply_pui"><div class="pui__6abRMf">{rating}</div>'
        f'<div class="pui__vn15t2">{content}</div><div class="pui__-0Ter1">{spans}</div>'
        '<div class="Vk05k"><span class="pui__gfuUIT"><span class="pui__blind">방문일</span>'
        f'<span class="pui__blind">{date}</span></span>'
        '<span class="pui__gfuUIT"><span class="pui__blind">1999년 1월 1일</span></span></div></li>'
    )


def navermap_page(items, more=True):
    link = {
        True: "<a><span>더</span>보기</a>",
        False: '<div style="DISPLAY : none"><a>더보기</a></div>',
        None: "",
    }[more]
    return f"<ul>{''.join(items)}</ul>{link}"


def diningcode_item(content, date="2025년 7월 3일", rating="5점"):
    fields = {"total_score": rating, "date": date, "review_contents": content}
    spans = "".join(
        f'<span class="{name}">{text}</span>'
        for name, text in fields.items()
        if text is not None
    )
    return f'<div class="latter-graph">{spans}</div>'


def diningcode_page(items, more=False, button=True):
    button_html = (
        ""
        if button is None
        else f'<a class="More__Review__Button"{"" if button else " hidden"}></a>'
    )
    control = (
        ""
        if more is None
        else f'<div id="div_more_review"{"" if more else " hidden"}>{button_html}</div>'
    )
    return "".join(items) + control


def run_snapshots(site, run_id, pages, first_seq=0):
    """Build the `snapshots` table rows for one crawl run."""
    metadata = {
        "site": site,
        "run_id": run_id,
        "place_id": run_id % 3,
        "url": "u",
        "captured_at": datetime(2025, 4, 1),
    }
    return [
        {**metadata, "snapshot_seq": seq, "html": html}
        for seq, html in enumerate(pages, first_seq)
    ]
