coalesce(nullif({arg}, ''), '(not set)')
