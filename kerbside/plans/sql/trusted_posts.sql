SELECT * EXCLUDE (received_at, image_binary, hand_label) FROM ${first_complete_posts}
