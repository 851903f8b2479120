-- Whether any risk rule fires.
{{rule_outcomes}} <> (false, false, false, false, false)
