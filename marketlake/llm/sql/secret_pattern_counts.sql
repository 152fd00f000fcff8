-- uses: document_words
SELECT
    doc_id,
    len([
        secret
        FOR secret IN regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '(password|passwd|secret|token|api_?key)["'']?\x20*[:=]\x20*["'']?([a-z0-9+/_.=-]+)',
            2
        )
        IF length(secret) >= 6
    ]) AS n_assign,
    len([secret FOR secret IN regexp_extract_all(text, 'AKIA[A-Z0-9]+') IF length(secret) >= 20]) AS n_access,
    len([secret FOR secret IN regexp_extract_all(text, '[0-9a-f]+') IF length(secret) >= 24]) AS n_hex
FROM document_words
