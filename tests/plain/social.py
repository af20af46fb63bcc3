from __future__ import annotations

import re

from tests.plain.values import (
    document,
    field,
    first,
    round_half_up,
    read_image_header,
    filter_by_feed,
)


def _image_columns(content):
    _, width, height = read_image_header(content) or (None, None, None)
    size_kb = None if width is None else len(content) / 1024
    return {"image_width": width, "image_height": height, "image_size_kb": size_kb}


def _author_columns(post):
    return {
        "author_handle": field(post, "author", "handle"),
        "author_name": field(post, "author", "displayName"),
        "author_avatar": field(post, "author", "avatar"),
    }


def image_profiles(stored_files):
    for file in (file for file in stored_files if file["kind"] == "download"):
        image_format, width, height = read_image_header(file["content"]) or (
            None,
            None,
            None,
        )
        yield {
            "address": file["address"],
            "image_id": file["address"].split("/")[-1].rsplit(".", 1)[0],
            "image_format": image_format,
            "width": width,
            "height": height,
            "image_dimensions": image_format and f"{width}x{height}",
            "size_kb": image_format and len(file["content"]) / 1024,
        }


def tweets(deliveries, files):
    for delivery in filter_by_feed(deliveries, "tweet_search"):
        response = document(delivery["body"], dict)
        usernames = {
            field(user, "id"): field(user, "username")
            for user in field(response, "includes", "users") or []
        }
        media = field(response, "includes", "media") or []
        photo_urls = {
            item.get("media_key"): item.get("url")
            for item in media
            if field(item, "type") == "photo"
        }
        for index, tweet in enumerate(field(response, "data") or []):
            if field(tweet, "id") is None or field(tweet, "author_id") is None:
                continue
            media_key = next(
                (
                    key
                    for key in field(tweet, "attachments", "media_keys") or []
                    if key in photo_urls
                ),
                None,
            )
            url = media_key and photo_urls[media_key]
            yield _image_columns(files.get(url)) | {
                "payload_id": delivery["payload_id"],
                "item_index": index,
                "tweet_id": tweet["id"],
                "username": usernames.get(tweet["author_id"]) or "",
                "author_id": tweet["author_id"],
                "text": field(tweet, "text") or "",
                "created_at": field(tweet, "created_at"),
                "lang": field(tweet, "lang"),
                "sensitive": bool(field(tweet, "possibly_sensitive")),
                "likes": field(tweet, "public_metrics", "like_count") or 0,
                "retweets": field(tweet, "public_metrics", "retweet_count") or 0,
                "image_url": url,
                "image_name": media_key and f"{tweet['id']}_{media_key}.jpg",
            }


def search_hits(deliveries, files):
    """Return the valid image search hits, deduplicated by file name, and the failure count."""
    hits_by_name, failure_count = {}, 0
    for delivery in (
        row
        for row in filter_by_feed(deliveries, "image_search")
        if row["request"] is not None
    ):
        for index, hit in enumerate(
            field(document(delivery["body"], dict), "images_results") or []
        ):
            file_name = f"{re.sub('[ /]', '_', delivery['request'])}_image_{index}.jpg"
            url = field(hit, "thumbnail")
            if file_name in hits_by_name:
                continue
            if read_image_header(files.get(url)) is None:
                failure_count += 1
                continue
            hits_by_name[file_name] = {
                "file_name": file_name,
                "payload_id": delivery["payload_id"],
                "hit_index": index,
                "url": url,
                "image_dimensions": "{1}x{2}".format(*read_image_header(files[url])),
                "file_size_in_kb": round_half_up(len(files[url]) / 1024, 4),
            }
    return list(hits_by_name.values()), failure_count


def _media_count(embed):
    embed_type = str(field(embed, "$type")).removeprefix("app.bsky.embed.")
    if (
        embed_type == "recordWithMedia"
        and field(embed, "media", "$type") == "app.bsky.embed.images"
    ):
        return _media_count(embed["media"])
    return (
        len(embed.get("images") or [])
        if embed_type == "images"
        else int(embed_type == "external")
    )


def published_posts(deliveries, term_lists):
    accounts = [row for row in term_lists if row["list_name"] == "account"]
    threads = (
        (row["request"], document(row["body"], dict))
        for row in filter_by_feed(deliveries, "post_thread")
    )
    details = {
        uri: post
        for uri, response in threads
        if (post := field(response, "thread", "post")) is not None
    }
    for delivery in filter_by_feed(deliveries, "post_event"):
        event = document(delivery["body"], dict)
        sources = [
            row["source"] for row in accounts if row["term"] == field(event, "did")
        ]
        operation, collection, record_key, record = (
            field(event, "commit", name)
            for name in ("operation", "collection", "rkey", "record")
        )
        if (
            not sources
            or (operation, collection) != ("create", "app.bsky.feed.post")
            or record_key is None
        ):
            continue
        uri = f"at://{event['did']}/{collection}/{record_key}"
        metric_keys = {
            "likes": "likeCount",
            "reposts": "repostCount",
            "replies": "replyCount",
        }
        yield {
            "payload_id": delivery["payload_id"],
            "uri": uri,
            "timestamp": first(
                field(record, "createdAt"),
                f"{delivery['received_at']:%Y-%m-%dT%H:%M:%S}",
            ),
            "text": first(field(record, "text"), "[No Content]"),
            "source": min(
                (source for source in sources if source is not None), default=None
            ),
            **_author_columns(details.get(uri)),
            **{
                name: details[uri].get(key) or 0 if uri in details else None
                for name, key in metric_keys.items()
            },
            "media_count": _media_count(field(record, "embed")),
        }


def _resolve_media_item(item, uri, files):
    if field(item, "$type") == "blob":
        if not (cid := field(item, "ref", "$link")):
            return None, "CID not found in blob"
        item = f"https://blobs.example/get?did={first(field((uri or '').split('/'), 2), 'unknown')}&cid={cid}"
    if not isinstance(item, str):
        return None, "Unrecognized media format"
    return item, None if files.get(item) else "Could not download image"


def landed_posts(deliveries, files):
    """Return the expected landing rows and failure records for post messages."""
    rows, failures, seen_uris = [], [], set()
    for delivery in filter_by_feed(deliveries, "post_message"):
        message = document(delivery["body"], dict)
        uri = field(message, "uri")
        lineage = {
            "payload_id": delivery["payload_id"],
            "media_index": None,
            "uri": uri,
        }
        if message is None or (uri is not None and uri in seen_uris):
            failures.append(
                lineage
                | {
                    "error": (
                        "Malformed message" if message is None else "Duplicate post"
                    )
                }
            )
            continue
        seen_uris.add(uri)
        images = []
        for index, item in enumerate(
            item
            for item in message.get("media_urls") or []
            if item not in (None, "", {})
        ):
            url, error = _resolve_media_item(item, uri, files)
            if error:
                failures.append(lineage | {"media_index": index, "error": error})
            else:
                images.append(
                    {"media_index": index, "image_url": url}
                    | _image_columns(files[url])
                )
        post = (
            lineage
            | _author_columns(message)
            | {name: message.get(name) for name in ("timestamp", "text", "source")}
        )
        post |= {
            name: field(message, "metrics", name)
            for name in ("likes", "reposts", "replies")
        }
        rows.extend(
            post | image
            for image in images or [{"image_url": None} | _image_columns(None)]
        )
    return rows, failures
