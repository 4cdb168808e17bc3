"""The shared genre vocabulary that puts catalog labels and feed genres side by side."""

# Catalog genre labels and the shared genre name each one is counted under.
CATALOG_GENRE_MAP = {
    "Comedies": "Comedy",
    "Dramas": "Drama",
    "Thrillers": "Thriller",
    "Action & Adventure": "Action",
    "Sci-Fi & Fantasy": "Sci-Fi",
    "Romantic Movies": "Romance",
    "Horror Movies": "Horror",
    "Children & Family Movies": "Family",
    "Anime Features": "Animation",
    "Documentaries": "Documentary",
    "Music & Musicals": "Music",
}

# Feed genre names that are spelled differently in the shared vocabulary.
TRENDING_GENRE_MAP = {
    "Science Fiction": "Sci-Fi",
}
