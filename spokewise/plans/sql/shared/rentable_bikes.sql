SELECT * FROM bikes WHERE is_free AND NOT is_reserved AND NOT is_disabled
