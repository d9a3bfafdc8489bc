SELECT *, NULL::TIMESTAMP AS exported_at FROM dictionary_export
