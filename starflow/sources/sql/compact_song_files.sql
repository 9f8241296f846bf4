SELECT
    file_path,
    if(len(split(file_path, '/')) > 2 AND split(file_path, '/')[2] <> '', split(file_path, '/')[2], 'other') AS shelf,
    modified_at,
    file_text
FROM song_files
