"""Cold-start strategies against direct pandas versions of their definitions."""

import os

import numpy as np
import pandas as pd

from basketry.plans import recommendations as rec

AS_OF = pd.Timestamp("2024-04-01", tz="UTC")
W135 = {"view": 1, "add_to_cart": 3, "purchase": 5}


def load(root, name, data_set="sf0.001"):
    return pd.read_parquet(os.path.join(root, data_set, f"{name}.parquet"))


def scored(root):
    i = load(root, "interactions")
    i = i[i.user_id.notna() & i.product_id.notna() & (i.ts <= AS_OF)].copy()
    i["user_id"] = i.user_id.astype("int64")
    i["product_id"] = i.product_id.astype("int64")
    return i


def demographic_vectors(root):
    """Per location: the boosted score of every catalog product, before any cut."""
    users, products, ev = load(root, "users"), load(root, "products"), scored(root)
    homes = users[users.location.notna()][["user_id", "location"]]
    cohort = ev.merge(homes, on="user_id").merge(products[["product_id"]], on="product_id")
    cohort["w"] = cohort.interaction_type.map(W135).fillna(0)
    catalog = products[["product_id", "category", "brand"]].sort_values("product_id").reset_index(drop=True)
    out = {}
    for loc, grp in cohort.groupby("location"):
        touched = grp.groupby("product_id").w.sum()
        v = catalog.product_id.map(touched).fillna(0.0).to_numpy(dtype=float)
        t = catalog[catalog.product_id.isin(touched.index)].copy()
        t["v"] = t.product_id.map(touched)
        popular = t.sort_values(["v", "product_id"], ascending=[False, True]).head(20)
        m = max(v.max(), 0.0)
        for col in ("category", "brand"):
            seen = []
            for val in popular[col]:
                if pd.notna(val) and val not in seen:
                    seen.append(val)
            for val in seen:
                v = v + np.where(catalog[col].to_numpy() == val, 0.1 * m, 0.0)
                m = v.max()
        score = v / m if m > 0 else v
        out[loc] = pd.Series(score, index=catalog.product_id)
    return out


def top(series, k=20):
    df = pd.DataFrame({"product_id": series.index, "score": series.values})
    df["key"] = df.score.round(9)
    return df.sort_values(["key", "product_id"], ascending=[False, True]).head(k)


def test_demographic_scores(spark, root):
    got = rec.demographic_scores_job(spark, os.path.join(root, "sf0.001")).toPandas()
    vecs = demographic_vectors(root)
    assert set(got.location) == set(vecs)
    for loc, vec in vecs.items():
        want = top(vec)
        g = got[got.location == loc].sort_values("rank")
        assert list(g.product_id) == list(want.product_id), loc
        assert np.allclose(g.score.to_numpy(), want.score.to_numpy(), atol=1e-9)


def context_vectors(root):
    ec = load(root, "event_context")
    products = load(root, "products")
    ev = scored(root)
    ev = ev[ev.product_id.isin(products.product_id)]
    j = ev[["interaction_id", "product_id"]].merge(ec, on="interaction_id")
    keys = ["time_of_day", "device", "location"]
    j = j.drop_duplicates(["interaction_id"] + keys)
    j[keys] = j[keys].fillna("<null>")
    counts = j.groupby(keys + ["product_id"]).size().rename("n").reset_index()
    counts["score"] = counts.n / counts.groupby(keys).n.transform("max")
    pop = ev.groupby("product_id").size()
    pop = pop / pop.max()
    return counts, pop


def user_context_vector(uc_row, counts, pop):
    if uc_row is None:
        return pop, "popularity"
    keys = ["time_of_day", "device", "location"]
    sel = counts
    for k in keys:
        val = uc_row[k] if pd.notna(uc_row[k]) else "<null>"
        sel = sel[sel[k] == val]
    return pd.Series(sel.score.to_numpy(), index=sel.product_id.to_numpy()), "context"


def test_context_scores(spark, root):
    got = rec.context_scores_job(spark, os.path.join(root, "sf0.001")).toPandas()
    users, uc = load(root, "users"), load(root, "user_context")
    counts, pop = context_vectors(root)
    ucd = {r.user_id: r for r in uc.itertuples(index=False)}
    for uid in users.user_id:
        row = ucd.get(uid)
        vec, basis = user_context_vector(None if row is None else row._asdict(), counts, pop)
        want = top(vec[vec > 0])
        g = got[got.user_id == uid].sort_values("rank")
        assert list(g.product_id) == list(want.product_id), uid
        if len(g):
            assert set(g.basis) == {basis}
            assert np.allclose(g.score.to_numpy(), want.score.to_numpy(), atol=1e-9)


def test_cold_start_blend(spark, root):
    data_dir = os.path.join(root, "sf0.001")
    got = rec.cold_start_blend_job(spark, data_dir).toPandas()
    users, uc, products = load(root, "users"), load(root, "user_context"), load(root, "products")
    cold = set(users.user_id) - set(load(root, "interactions").query("ts <= @AS_OF").user_id.dropna().astype("int64"))
    vecs = demographic_vectors(root)
    counts, pop = context_vectors(root)
    ucd = {r.user_id: r for r in uc.itertuples(index=False)}
    catalog = products.product_id.sort_values().to_numpy()
    loc_of = dict(zip(users.user_id, users.location))
    for uid in sorted(cold):
        row = ucd.get(uid)
        cvec, _ = user_context_vector(None if row is None else row._asdict(), counts, pop)
        c = pd.Series(catalog, index=catalog).map(cvec).fillna(0.0)
        loc = loc_of.get(uid)
        d = vecs[loc].reindex(catalog).fillna(0.0) if loc in vecs else pd.Series(0.0, index=catalog)
        score = 0.7 * d + 0.3 * c
        want = top(score)
        g = got[got.user_id == uid].sort_values("rank")
        assert list(g.product_id) == list(want.product_id), uid
        src = np.where(c.reindex(g.product_id).to_numpy() > d.reindex(g.product_id).to_numpy(),
                       "context", "demographic")
        assert list(g.recommendation_source) == list(src), uid
