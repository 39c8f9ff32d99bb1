-- The standard form of the company name in raw_name.
trim(regexp_replace(
    lower(raw_name),
    '[ \t\n\x0B\f\r]+(inc|ltd|llc|corp|corporation)\.?(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$',
    '\2'
), ' ')
