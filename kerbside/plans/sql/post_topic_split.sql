SELECT uri, source, clean_text, category FROM ${classified_posts}
