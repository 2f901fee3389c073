import datetime as dt

from shopquant.plans import model


def test_polarity_model_learns_signal(spark):
    # Reviews made up for the test: rating follows the wording.
    good = ["great product love it", "works great very happy", "excellent quality love", "happy great buy"]
    bad = ["broken junk hate it", "terrible broke fast", "awful quality hate", "junk terrible refund"]
    rows = []
    for i in range(400):
        pos = i % 2 == 0
        text = (good if pos else bad)[i % 4]
        rows.append((f"r{i}", "h", f"{text} item{i % 7}", 5.0 if pos else 1.0))
    rows += [("u1", "h", "love it great", None), ("u2", "h", "hate it junk", float("nan"))]
    store = spark.createDataFrame(rows, "review_id string, review_headline string, review_body string, star_rating double")
    fitted, auc = model.fit_polarity(store)
    assert auc > 0.9
    scored = {r.review_id: r.predicted_positive for r in model.score_unrated(fitted, store).collect()}
    assert scored == {"u1": True, "u2": False}
