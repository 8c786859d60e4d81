from collections import Counter

from tests.brute_force import basics as b


def count_by_key(db):
    return Counter(post.author for post in db.posts).items()


def running_count(db):
    for author, posts in b.group_by(db.posts, lambda post: post.author).items():
        yield from ((post.post_id, author, n) for n, post in enumerate(posts, 1))


def dedup_keep_last(db):
    for posts in b.group_by(db.posts, lambda post: b.folded(post.author)).values():
        last_post = posts[-1]
        author_variants = {post.author for post in posts}
        yield last_post.post_id, last_post.author, last_post.message, len(posts), len(
            author_variants
        )


def top_authors_daily(db):
    posts_by_day = b.group_by(
        (p for p in db.posts if p.posted_at), lambda post: post.posted_at.date()
    )
    running_totals = Counter()
    for day in sorted(posts_by_day):
        daily_counts = Counter(post.author for post in posts_by_day[day])
        running_totals += daily_counts
        top_authors = sorted(
            daily_counts.items(),
            key=lambda pair: (-pair[1], b.nulls_first_key(pair[0])),
        )[:5]
        for rank, (author, n) in enumerate(top_authors, 1):
            yield day, rank, author, n, running_totals[author], b.percent(
                n, daily_counts.total()
            )


def replay_table(db):
    for tick in range(int(2.5 * len(db.posts))):
        pass_no, i = divmod(tick, len(db.posts))
        yield tick, pass_no, db.posts[i].post_id, db.posts[i].author, db.posts[
            i
        ].message
