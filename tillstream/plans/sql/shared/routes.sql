-- The topic of each event type.
SELECT * FROM (VALUES
    ('login', 'user-events'), ('logout', 'user-events'), ('search', 'user-events'),
    ('product_view', 'user-events'), ('add_to_cart', 'orders'), ('remove_from_cart', 'orders'),
    ('checkout', 'orders'), ('purchase', 'orders'), ('payment', 'payments'),
    ('review', 'notifications')) AS routes (event_type, topic)
