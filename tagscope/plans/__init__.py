"""Jobs over an archive folder: single results, ad-hoc SQL and the end-to-end study."""
