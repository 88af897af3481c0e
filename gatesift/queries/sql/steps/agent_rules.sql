-- For each class, its labels and the patterns that select them, in order of precedence.
SELECT * FROM (VALUES
    ('browser', 1, 'ClaudeBot', 'claudebot|claude-searchbot'),
    ('browser', 2, 'Googlebot', 'googlebot'),
    ('browser', 3, 'Bingbot', 'bingbot'),
    ('browser', 4, 'AhrefsBot', 'ahrefsbot'),
    ('browser', 5, 'SemrushBot', 'semrushbot'),
    ('browser', 6, 'DotBot', 'dotbot'),
    ('browser', 7, 'MJ12Bot', 'mj12bot'),
    ('browser', 8, 'YandexBot', 'yandexbot'),
    ('browser', 9, 'Baiduspider', 'baiduspider'),
    ('browser', 10, 'FacebookBot', 'facebookexternalhit'),
    ('browser', 11, 'TwitterBot', 'twitterbot'),
    ('browser', 12, 'Other Bot', 'bot|crawler|spider'),
    ('browser', 13, 'Vivaldi', 'vivaldi'),
    ('browser', 14, 'UC Browser', 'ucbrowser'),
    ('browser', 15, 'Samsung Internet', 'samsungbrowser'),
    ('browser', 16, 'Brave', 'brave'),
    ('browser', 17, 'Yandex', 'yabrowser'),
    ('browser', 18, 'Opera', 'opr/|opera'),
    ('browser', 19, 'Edge', 'edg/|edge/'),
    ('browser', 20, 'Firefox', 'firefox'),
    ('browser', 21, 'Chrome', 'chrome'),
    ('browser', 22, 'Safari', 'safari'),
    ('os', 1, 'Android', 'android'),
    ('os', 2, 'iOS', 'iphone|ipad'),
    ('os', 3, 'macOS', 'mac os x|macintosh'),
    ('os', 4, 'Windows', 'windows'),
    ('os', 5, 'ChromeOS', 'cros'),
    ('os', 6, 'Linux', 'linux'),
    ('os', 7, 'FreeBSD', 'freebsd'),
    ('device', 1, 'Bot', 'bot|crawler|spider'),
    ('device', 2, 'Smart TV', 'smart-tv|smarttv|hbbtv|roku|apple tv|netcast'),
    ('device', 3, 'Tablet', 'ipad'),
    ('device', 4, 'Mobile', 'mobile|iphone|android'),
    ('device', 5, 'Desktop', '[^ ]')
) AS rules (class, precedence, label, pattern)
